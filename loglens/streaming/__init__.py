"""Structured Streaming jobs over a landing directory tree of log files.

Every job reads the tree with the file source (recursive, each file once by
path, progress in a caller-named checkpoint), reuses the batch transforms of
``loglens.operators`` on each micro-batch, and writes through ``foreachBatch``
into per-batch folders that a replayed batch overwrites, so a restart neither
loses nor repeats output.
"""
