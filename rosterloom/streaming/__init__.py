"""Structured Streaming jobs. Each job starts a query and returns it.

All micro-batch updates are idempotent and independent of arrival order, so a query that restarts
from its checkpoint and replays its last batch neither loses nor duplicates rows.
"""
