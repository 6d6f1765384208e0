"""Incremental ingest and continuously maintained aggregates (Structured Streaming)."""
