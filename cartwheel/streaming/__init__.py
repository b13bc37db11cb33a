"""Structured Streaming jobs over arriving activity-log files."""
