"""Structured Streaming jobs over the message log and the feed snapshots.

Each stream reads a Parquet location in bounded batches and does its work in
``foreachBatch``. Outputs go to tagged slices named by stream and batch id, so
a batch replayed after a failure overwrites its own output, and the checkpoint
records a batch only after its writes.
"""
