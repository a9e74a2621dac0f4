"""Operators for preparing text corpora: archives, quality, mixing, tokens, duplicates, sharding and search."""
