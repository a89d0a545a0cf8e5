"""Structured Streaming jobs: the live monitoring job and the streaming ingest."""
