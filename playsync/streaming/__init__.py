"""Structured Streaming jobs: the same operators applied to landed files as they arrive.

Each job reads a folder (or glob) of landed Parquet files as a stream,
checkpoints its progress and state, and writes to a table that a restart
resumes without repeating or losing work.
"""
