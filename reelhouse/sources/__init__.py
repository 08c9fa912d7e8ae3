"""Readers for raw deliveries and the landed delivery history."""
