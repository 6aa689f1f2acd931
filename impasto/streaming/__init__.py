"""Structured Streaming jobs: the batch operators applied to files and records as they arrive."""
