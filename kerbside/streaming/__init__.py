"""Structured Streaming jobs that incrementally update tables from incoming feeds.

Each job is a ``StreamJob`` that accepts any streaming DataFrame with the feed's schema, and has a
companion function that backfills it from the stored feed and returns the result. When rerun with
the same ``output_dir``, the backfill resumes where it stopped.
"""
