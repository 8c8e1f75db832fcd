"""Readers and writers: project tables, the Parquet lake, catalog tables, the quote fetch."""
