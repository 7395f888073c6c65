"""Structured Streaming jobs that incrementally update stored reports as files arrive.

Late data is always accepted, so there are no watermarks. Results are plain partitioned Parquet tables, and
replaying a micro-batch after a restart is idempotent.
"""
