"""Readers and writers: Parquet, CSV, workbooks and versioned tables."""
