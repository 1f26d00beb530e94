"""Readers and writers for declared tables, CSV and ZIP files, extracts and incrementally updated tables."""
