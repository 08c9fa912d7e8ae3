"""Operators with semantics worth naming: keyed upsert replay, interval sweeps,
sessionisation, heavy hitters and per-group top-k."""
