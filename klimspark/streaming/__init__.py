"""Structured Streaming jobs: incremental reports and feed ingest."""
