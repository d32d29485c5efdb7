"""Readers and writers for Parquet tables, CSV exports and shared scratch space."""
