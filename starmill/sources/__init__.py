"""Readers and writers for Parquet files, named tables, CSV and scratch storage."""
