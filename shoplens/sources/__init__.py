"""Readers and writers: raw feed files, Parquet and CSV datasets, topics, JDBC."""
