"""Structured Streaming jobs: continuous member ingest and a continuously updated firm-year table."""
