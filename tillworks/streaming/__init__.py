"""Structured Streaming jobs that incrementally update a dataset's tables.

Each job takes a dataset and a streaming DataFrame and returns a ``DataStreamWriter``; the caller
sets a checkpoint location and a trigger and starts it. Dependent tables are committed atomically,
and row versions are resolved by source order rather than arrival order. The results are therefore
unaffected by late data, duplicates, replayed batches and restarts.
"""
