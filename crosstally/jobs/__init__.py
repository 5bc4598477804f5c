"""Batch jobs. Each takes its inputs and an output directory, and returns a ``TableStore`` for that directory."""
