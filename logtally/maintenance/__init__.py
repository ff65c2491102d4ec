"""Batch maintenance jobs for stored data: recounts, compaction, backfill and retention."""
