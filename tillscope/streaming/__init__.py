"""Structured Streaming jobs that update tables incrementally as rows arrive.

Rows that complete or correct an order are processed however late they arrive. Where a job has a watermark, it only
bounds Spark's state: late rows are counted and written to the target table through a separate path.
"""
