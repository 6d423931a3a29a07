"""Structured Streaming jobs: continuous ingest and continuously updated means."""
