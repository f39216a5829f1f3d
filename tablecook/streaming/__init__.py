"""Structured Streaming versions of the landing, cooking, merging and monitoring jobs."""
