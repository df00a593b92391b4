"""Readers: Parquet tables, text lines, delimited files, JSON posts, topics."""
