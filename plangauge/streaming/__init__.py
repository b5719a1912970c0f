"""Stored results, updated incrementally with Structured Streaming as new rows arrive."""
