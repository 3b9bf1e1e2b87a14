"""Structured Streaming forms of today's routes, the mutation queue and the fare loader."""
