"""Readers and writers: landed tables, raw stores, captured bodies, plays, stats and quarantine."""
