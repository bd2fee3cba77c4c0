"""Structured Streaming versions of the collection and trend jobs."""
