"""Structured Streaming jobs that process all available input exactly once and then stop."""
