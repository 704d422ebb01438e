"""Data sources: typed Parquet tables, well-formed CSV files and unvalidated raw dumps."""
