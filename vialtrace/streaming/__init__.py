"""Structured Streaming jobs that incrementally update warehouse tables from files, batches and messages.

Spark may retry a micro-batch after a failure. Each table therefore records its progress in the same
commit as its rows, so results don't depend on restarts or micro-batch boundaries.
"""
