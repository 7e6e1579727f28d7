"""Structured Streaming queries over a message topic."""
