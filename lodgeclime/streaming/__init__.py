"""Structured Streaming jobs. All retain late data and resume with exactly-once semantics."""
