"""Structured Streaming jobs: file ingest, running aggregates, stream dedup and upsert."""
