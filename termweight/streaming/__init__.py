"""Structured Streaming versions of the counting, indexing and search jobs."""
