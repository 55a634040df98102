"""Incremental and streaming jobs.

Streams read a folder that new Parquet files land in, keep their state and
progress in a checkpoint folder (restart-safe, exactly-once into their output
tables) and can be run continuously or as ``availableNow`` catch-up runs.
Incremental merges fold batches of rows into stored tables; merging a batch
twice changes nothing.
"""
