"""Structured Streaming jobs: incremental preprocessing, hourly counts, continuous quoting.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch to its own output segment, replacing that segment when a batch is
replayed after a failure, so stopping and restarting at any point yields the
same final tables.
"""
