"""Structured Streaming versions of batch jobs."""
