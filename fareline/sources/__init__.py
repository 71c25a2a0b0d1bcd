"""Readers and writers: monthly CSV files, landed Parquet, tables and layouts."""
