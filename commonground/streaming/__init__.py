"""Structured Streaming jobs: the archive and its feeds consumed incrementally.

Every job checkpoints under the session's shared checkpoint folder and writes
either through Spark's exactly-once file sink or, from ``foreachBatch``, into
one folder per micro-batch id that a replay overwrites. Stopping and
restarting a job therefore never loses or double-applies a batch.
"""
