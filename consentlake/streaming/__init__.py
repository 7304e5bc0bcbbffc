"""Incremental forms of the zone jobs and of raw-line ingest (Structured Streaming)."""
