"""Readers and writers: line folders, line tables, topics and sinks."""
