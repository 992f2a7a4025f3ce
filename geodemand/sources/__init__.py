"""Readers and writers for CSV files, Parquet tables and persisted stages."""
