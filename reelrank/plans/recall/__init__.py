"""Recall rules: candidate generation for movie recommendations."""
