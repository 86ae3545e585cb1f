"""Structured Streaming jobs: file-by-file ingestion, change feeds and live aggregates.

Every sink is a ``foreachBatch`` that overwrites a folder named after the
micro-batch id, so a batch replayed after a failure replaces its own output
instead of adding to it; with the query's checkpoint this gives each input
row exactly one effect across restarts.
"""
