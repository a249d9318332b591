"""Structured Streaming jobs that incrementally update a store's tables from the feeds."""
