"""Structured Streaming versions of the tap ingest and the daily crowd density.

Both read a folder of arriving feed files and keep their progress in a
checkpoint folder, so a stopped job picks up where it left off.  Rows written
through foreachBatch go into a folder named by the batch id with overwrite, so
a batch replayed after a failure replaces its own output instead of adding to
it; other outputs use the file sink, which is exactly once by itself.  The
density keeps distinct visits and per-place counts in the state store, so each
micro-batch costs work in proportion to the batch, not to the day.
"""
