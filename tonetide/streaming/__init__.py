"""Incremental jobs: running aggregates over arriving articles, per-day
upserts and exactly-once loading of landed CSV files."""
