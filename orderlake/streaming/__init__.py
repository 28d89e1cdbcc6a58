"""Structured Streaming jobs that consume the order topic."""
