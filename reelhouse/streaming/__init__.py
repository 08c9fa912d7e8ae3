"""Structured Streaming jobs that load deliveries as they arrive."""
