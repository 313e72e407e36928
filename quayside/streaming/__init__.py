"""Structured Streaming jobs: sinks with exactly-once batch writes, stateful counts, monitors."""
