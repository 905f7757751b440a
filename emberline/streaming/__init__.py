"""Structured Streaming runs of the daily increments over landed payload files."""
