"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive months late and must still be processed, so these jobs use no watermark. Spark replays an
uncommitted micro-batch after a restart, so every job's batch writes are idempotent.
"""
