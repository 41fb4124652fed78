"""Structured Streaming versions of the quote jobs."""
