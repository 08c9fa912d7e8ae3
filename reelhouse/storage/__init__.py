"""Catalog tables stored as Parquet: overwrite, registration and commit records."""
