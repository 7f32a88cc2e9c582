"""Structured Streaming jobs. Each consumes logs as streaming DataFrames and writes its tables to a folder.

`inbox` ingests logs that arrive as files, and `backfill` replays historical logs through a job.
"""
