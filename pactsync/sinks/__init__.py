"""Atomic writes to Parquet snapshots, catalog tables and SQL databases."""
