"""Structured Streaming versions of the jobs that support streaming input."""
