"""Batch and streaming analytics for ranked game ladders, built on Spark DataFrames.

The package turns landed league responses and account lookups into raw player
records, gates snapshot documents before they are published, and derives win
rates, per-tier summaries, leaderboards and ladder history from the snapshots.

Every public function takes and returns DataFrames (or writes them); the
``jobs`` module wires the functions to tables stored under one root folder.
"""

__all__ = ["jobs"]
