"""Structured Streaming jobs that incrementally update tables as files, results and pages arrive.

Each call processes the available data and then stops, so it works with any scheduler. Checkpoints are stored alongside
the tables. Every write is keyed by batch id or by the content it loads, so replaying a batch after a crash
is idempotent.
"""
