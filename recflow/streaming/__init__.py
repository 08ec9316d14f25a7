"""Structured Streaming jobs: the event archive and the speed view.

Both read the rating topic and decode it with the same expressions the
batch jobs use.  The speed view is written through an idempotent
per-batch upsert store, so replayed micro-batches change nothing and
readers always see one current row per window and movie.
"""
