"""Structured Streaming jobs over captures."""
