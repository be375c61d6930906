"""Structured Streaming jobs: patent ingest, monthly counts, and graph upserts.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off: the file sink's log makes appends exactly-once, and ``foreachBatch`` writers
overwrite the output of their own batch id, so a replayed batch replaces itself.
"""
