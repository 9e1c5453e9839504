"""Structured Streaming jobs and the stored tables they maintain."""
