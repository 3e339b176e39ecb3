"""Readers and writers for Parquet datasets, JSON, CSV and tables that support upserts."""
