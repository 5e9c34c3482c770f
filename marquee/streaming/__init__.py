"""Structured Streaming versions of the ingest and counting jobs.

Sources are folders of landed Parquet files read with an explicit schema; progress and state
live in a checkpoint folder, so a query stopped at any point resumes where it committed. Sinks
are exactly-once: the Parquet file sink's own commit log, or ``foreachBatch`` writing each
micro-batch to a folder named by its batch id, which a replayed batch rewrites with the same rows.
"""
