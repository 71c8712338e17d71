"""Structured Streaming jobs that process the change feeds and nightly extracts."""
