"""Structured Streaming jobs: continuous indexing and live search."""
