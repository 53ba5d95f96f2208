"""Structured Streaming jobs: trade ingest, minute bars, live boards and feeds.

Each stream writes through ``foreachBatch`` into folders keyed by batch id,
so a retried batch overwrites its own output and a restart from the
checkpoint neither loses nor doubles rows.
"""
