"""Structured Streaming ingest, bucketing, features and decisions."""
