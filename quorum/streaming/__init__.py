"""Structured Streaming jobs that keep forum tables current as rows arrive.

Each job reads a growing folder of Parquet files as a stream, keeps its
progress in a checkpoint folder (so a restart neither loses nor repeats
input), and after every micro-batch writes its output table in a
per-batch folder ``batch_id=N``. Rewriting a batch's folder on replay is
idempotent, and readers take the newest version of each key.
"""
