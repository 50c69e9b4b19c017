"""Structured Streaming jobs: keyed state tables, live joins, counters, file ingestion."""
