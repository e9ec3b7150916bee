"""Structured Streaming ingest of day files with published lists and hit counts."""
