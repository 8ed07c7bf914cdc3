"""Structured Streaming jobs: exactly-once ingest, merge by key and running word counts."""
