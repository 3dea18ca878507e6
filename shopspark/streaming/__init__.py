"""Structured Streaming versions of the cleaning jobs and a live per-person order table."""
