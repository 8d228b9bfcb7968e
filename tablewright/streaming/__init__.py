"""Incremental jobs: Structured Streaming queries and batch upserts.

Every streaming job keeps its progress and operator state in a checkpoint
folder, so a stopped job resumes where it left off without losing or
repeating input. Sinks are exactly-once: appends go to Spark's file sink
(which commits through its own metadata log), and updated aggregates go to an
update log keyed by micro-batch id, read back as the latest value per key.
"""
