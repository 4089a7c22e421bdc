"""Composed jobs: collecting raw records, gating and publishing snapshots, the daily run."""
