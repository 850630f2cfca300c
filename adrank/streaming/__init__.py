"""Structured Streaming versions of the recommender and of feed ingest."""
