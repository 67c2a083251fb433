"""Structured Streaming jobs that ingest Parquet files from a landing directory.

Each job stores its checkpoint and results in one directory. When restarted with that directory, it
resumes from the checkpoint. Writes are idempotent, so a replayed batch is applied only once.
"""
