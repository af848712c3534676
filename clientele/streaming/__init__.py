"""Incremental jobs on Structured Streaming.

Each stream keeps its running state in Spark's state store (inside the
checkpoint folder) and appends the rows that changed in each micro-batch to
a changelog folder keyed by batch id.  Readers take the latest row per key,
so a batch replayed after a failure (same state, same input, same rows)
changes nothing: the result is exactly-once.
"""
