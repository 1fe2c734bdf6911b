"""Readers and writers for CSV feeds, reject files, Parquet tables and the store."""
