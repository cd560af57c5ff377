"""Structured Streaming jobs over dump files as they land."""
