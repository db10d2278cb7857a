"""Structured Streaming jobs.

A retraction is detected by a spot's absence from an entire file, files arrive out of order, and late rows must not be
dropped. A watermark could never evict state under these constraints, so the jobs keep state in partitioned tables
rather than in executor memory. Every job detects data it has already written, which makes replays idempotent.
"""
