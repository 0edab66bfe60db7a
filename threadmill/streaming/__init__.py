"""Structured Streaming jobs: silver, gold, feed ingest and search requests."""
