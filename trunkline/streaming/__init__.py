"""Streaming jobs that incrementally update stored tables.

Each comes in two forms. A builder such as ``usage_summary`` takes streaming DataFrames from any source
and returns a ``StreamJob`` to start. A function such as ``stream_usage_summary_upsert`` takes a data
folder, replays its table through that job in several micro-batches and returns the final table.

The ``sql`` folder holds DuckDB queries that define the expected output, each named after its job.
"""
