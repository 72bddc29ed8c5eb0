"""Structured Streaming jobs. State is persisted in tables, so late data is never dropped."""
