"""Structured Streaming forms of the merges and monitors.

Change files are read with a declared schema and processed with ``foreachBatch`` under an
``availableNow`` trigger: every pending file is processed, progress is saved in the query's
checkpoint folder, and the query stops. Each batch commits the warehouse tables it changes
together with its batch id, so a batch that Spark replays after a failure is skipped.
"""
