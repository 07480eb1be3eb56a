"""Structured Streaming jobs that incrementally update tables as order lines and stock counts arrive."""
