"""Structured Streaming jobs: landing the log, incremental loads, live counts."""
