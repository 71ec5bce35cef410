"""Structured Streaming versions of trip ingest, deduplication and windowed counts."""
