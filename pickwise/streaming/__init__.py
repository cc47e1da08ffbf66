"""Structured Streaming jobs that update tables incrementally, recover from restarts and never drop late data."""
