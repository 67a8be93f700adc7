"""Readers and writers: Parquet tables, CSV files, workbooks, order logs and message topics."""
