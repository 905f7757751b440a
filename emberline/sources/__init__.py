"""Readers: stored tables and landed feed payloads."""
