"""Structured Streaming jobs for the revision feed and archive API responses.

Corrections arrive weeks late, so the jobs use no watermark and never drop late data. Micro-batches
are applied idempotently, which together with checkpointing ensures that a restart neither loses
nor duplicates data.
"""
