"""Recommendation candidates and rating-log analytics on Apache Spark.

Each analysis takes DataFrames and returns a DataFrame. Most have a ``*_query(spark, data_dir)``
wrapper that runs them with default settings on a directory of Parquet tables.
"""

__version__ = "0.1.0"
