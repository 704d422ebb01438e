"""Dataset profiling: volumes, genres, users, tags and data quality."""
