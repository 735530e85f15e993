"""Structured Streaming versions of the daily loads."""
