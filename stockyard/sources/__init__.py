"""Readers and writers: stored tables, delivered lines and files, report sinks, catalog tables."""
