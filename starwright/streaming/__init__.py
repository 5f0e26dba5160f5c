"""Structured Streaming jobs that ingest each incoming file exactly once."""
