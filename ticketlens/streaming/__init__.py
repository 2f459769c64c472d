"""Structured Streaming variants of the incremental stages."""
