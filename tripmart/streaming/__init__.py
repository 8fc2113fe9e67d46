"""Structured Streaming jobs: exactly-once ingestion of landed trip files,
continuous staging for a known month, and running aggregates over staged trips."""
