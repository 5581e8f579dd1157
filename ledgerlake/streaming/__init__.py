"""Structured Streaming jobs over landing order versions."""
