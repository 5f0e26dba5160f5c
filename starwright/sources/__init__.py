"""Readers and writers for strict CSV, Parquet tables, versioned table sets and shared scratch storage."""
