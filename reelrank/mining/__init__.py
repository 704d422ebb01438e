"""Relationships between movies, mined from rating co-occurrence and rating sequences."""
