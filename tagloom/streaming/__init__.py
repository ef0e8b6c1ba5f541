"""Structured Streaming jobs: feed upsert, behaviour-log ingest, hourly counts, live RFM."""
