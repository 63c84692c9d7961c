"""Incremental maintenance of stored tables from Structured Streaming sources."""
