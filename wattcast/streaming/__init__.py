"""Incremental upkeep of current tables: batch merges and Structured Streaming jobs."""
