"""Readers: typed Parquet tables and the raw trajectory and truth text."""
