"""Structured Streaming jobs that score and monitor records as they arrive."""
