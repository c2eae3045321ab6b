"""Structured Streaming versions of the ingest and ETL jobs."""
