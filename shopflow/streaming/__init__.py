"""Structured Streaming versions of the running reports, landing and deduplication."""
