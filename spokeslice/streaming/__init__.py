"""Structured Streaming jobs that keep stored tables up to date.

These jobs must accept arbitrarily late records and deduplicate any redelivered key, so no watermark could ever evict
their state. Instead, they store their history in date-partitioned tables, and each micro-batch reads only the
partitions it affects.
"""
