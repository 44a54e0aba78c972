"""Structured Streaming jobs over arriving station readings."""
