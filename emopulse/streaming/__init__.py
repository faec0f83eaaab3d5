"""Structured Streaming and incremental-merge versions of the batch jobs.

The comment export is read as a file stream.  Late comments are never
dropped, so no watermark is set; aggregations keep their state in the
query's checkpoint and results are upserted from ``foreachBatch``.  At large
state sizes, run these queries with the RocksDB state store provider.
"""
