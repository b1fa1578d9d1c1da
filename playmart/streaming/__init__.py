"""Structured Streaming jobs over arriving log events."""
