"""Structured Streaming: file ingest into bronze and stream-maintained tables."""
