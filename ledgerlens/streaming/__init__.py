"""Structured Streaming jobs: masking at ingest, error-rate monitor,
current payment state."""
