"""Structured Streaming: the daily feed loaded as saved polls arrive."""
