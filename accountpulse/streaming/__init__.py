"""Structured Streaming jobs over arriving event and ticket files."""
