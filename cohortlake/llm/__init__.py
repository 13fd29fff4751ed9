"""Operators for preparing text corpora: archives, extraction, deduplication, filtering, mixing and token files."""
