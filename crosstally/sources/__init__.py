"""Readers for Parquet tables, workbooks and CSV files."""
