"""Structured Streaming jobs that incrementally update tables from the order and message feeds."""
