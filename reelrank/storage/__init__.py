"""Output storage: persisted Parquet tables and scratch space on shared storage."""
