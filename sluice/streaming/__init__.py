"""Structured Streaming building blocks for writing to tables with exactly-once semantics."""
