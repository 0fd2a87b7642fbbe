"""Structured Streaming jobs: ingestion, and live views that consume the same message stream."""
