"""Structured Streaming jobs that keep the plays, stats, counts and ingest outcomes current."""
