"""Structured Streaming jobs that keep the per-asset tables current."""
