"""Structured Streaming jobs that incrementally update tables as event files arrive."""
