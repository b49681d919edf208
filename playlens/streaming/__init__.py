"""Structured Streaming jobs that incrementally update tables from plays, logs and images."""
