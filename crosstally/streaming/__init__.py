"""Structured Streaming jobs that incrementally update stored tables.

The jobs must not drop late data, so they use no watermarks. Long-lived state is kept in the stored tables rather
than in the executors' state store, and each micro-batch reads only the partitions it needs. A micro-batch updates
all of its job's tables in one atomic commit and is idempotent on replay.
"""
