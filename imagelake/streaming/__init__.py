"""Structured Streaming versions of the file-set, scoring and metrics jobs."""
