"""Structured Streaming jobs.

Each job starts from the earliest record in its source, checkpoints its progress and writes
idempotently, so retried batches add no duplicates. Results are independent of batch boundaries.
"""
