"""Readers and writers for landing folders, Parquet archives and stored tables."""
