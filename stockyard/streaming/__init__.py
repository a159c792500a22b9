"""Structured Streaming jobs that keep reports up to date as price rows and delivered lines
arrive."""
