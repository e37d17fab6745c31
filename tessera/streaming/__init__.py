"""Streaming jobs over arriving connection-log files."""
