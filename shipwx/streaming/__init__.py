"""Structured Streaming versions of the ingest and monitoring jobs.

Each job reads its input table as a stream of files, keeps its progress in a
checkpoint folder, and writes with exactly-once semantics: append-only
results go to Spark's file sink (whose commit log makes replays harmless),
and stateful results are written per micro-batch by ``foreachBatch`` with
idempotent overwrites or merges. A stopped job restarts from its checkpoint
without losing or repeating rows.
"""
