"""Structured Streaming jobs: landing, deduplication and running statistics."""
