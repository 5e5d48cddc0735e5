"""Structured Streaming jobs over arriving reading-line files.

Arriving files land in a folder as Parquet files with the line-table schema (``file_name``,
``byte_offset``, ``line``, ``arrived_at``).  Spark's file source takes them oldest first, so a
folder filled in arrival order is read in arrival order, up to ``BATCH_BYTES`` per micro-batch.
Every job runs with ``trigger(availableNow=True)``: it processes what has landed and stops, and
a rerun resumes from its checkpoint, so a stopped job restarts without losing or repeating rows.
"""
