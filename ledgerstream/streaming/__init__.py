"""Structured Streaming jobs with exactly-once batch commits."""
