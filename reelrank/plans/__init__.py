"""Batch analyses, each a DataFrame plan over the rating log and the catalogue."""
