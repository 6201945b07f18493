"""Preparation of text corpora: deduplication, filtering, mixing, sharding and archives."""
