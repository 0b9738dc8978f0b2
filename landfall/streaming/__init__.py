"""Structured Streaming jobs that watch a directory of deliveries.

Records can arrive months late with dates that are decades off, so no job uses a watermark: it
would drop valid rows. State is kept on disk in RocksDB instead, and every sink is idempotent
when a micro-batch is replayed.
"""
