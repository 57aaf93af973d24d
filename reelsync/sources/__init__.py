"""Readers for Parquet extracts, relational databases and log streams."""
