"""Streaming jobs: the request log and the CSV exports ingested as they land."""
