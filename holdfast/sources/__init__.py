"""Readers and writers for Parquet tables, the change feed, versioned output and INSERT scripts."""
