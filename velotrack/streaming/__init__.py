"""Structured Streaming jobs over the landing zone and the request log."""
