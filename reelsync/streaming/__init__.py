"""Structured Streaming jobs that incrementally update stored tables.

Every job accepts late data, counts each row exactly once, and resumes from its checkpoint after
a restart.
"""
