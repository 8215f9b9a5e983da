"""Structured Streaming jobs: audit ingest, page popularity, service-call files."""
