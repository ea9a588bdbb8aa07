"""Batch jobs that write tables: the daily summary, backfills and repairs."""
