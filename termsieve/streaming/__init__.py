"""Structured Streaming jobs that update counts, term lists and tags with exactly-once semantics."""
