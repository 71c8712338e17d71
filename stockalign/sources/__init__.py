"""Readers and writers for Parquet tables, relational databases and update files."""
