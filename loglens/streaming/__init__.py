"""Structured Streaming jobs that incrementally update a persisted result as logs arrive."""
