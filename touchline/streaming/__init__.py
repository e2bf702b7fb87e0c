"""Structured Streaming versions of the live analyses."""
