"""Readers and writers for Parquet tables, delimited text, database files and reports."""
