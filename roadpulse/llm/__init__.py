"""Operators for preparing text corpora: search, scanning, deduplication, encoding."""
