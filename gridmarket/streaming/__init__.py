"""Structured Streaming jobs that incrementally update tables as reports, dispatch rows and forecasts arrive.

Each job has a ``start`` function, which takes streaming DataFrames and a store directory, and a ``read`` function,
which returns the table as of the last committed micro-batch. Each batch appends its changes through Spark's Parquet
sink, whose commit log makes them visible atomically and exactly once, even after a restart or replay.

The market revises values weeks later, and those late revisions must be applied. No job sets a watermark, so state grows
with history. The jobs therefore always use the disk-backed RocksDB state store, regardless of session configuration.
"""
