"""Structured Streaming jobs: running weekly and category totals, landed file ingest."""
