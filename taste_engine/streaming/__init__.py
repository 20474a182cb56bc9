"""Structured Streaming jobs over the rating events."""
