"""Readers and writers for Parquet and CSV tables, raw extracts and relational databases."""
