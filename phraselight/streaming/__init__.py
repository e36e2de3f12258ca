"""Structured Streaming jobs that incrementally update scores and counts as texts arrive."""
