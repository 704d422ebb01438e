"""Schemas and I/O for the typed tables stored as ``<data_dir>/<name>.parquet``.

Timestamps are epoch seconds. IDs are never null, ``movies`` has one row per movie, and feed rows
with the same ``event_id`` are exact duplicates. Nothing else is assumed: other columns are
nullable, ratings may be duplicated, and a rated movie may be missing from ``movies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_RAW_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "movie_tags": "user_id BIGINT, movie_id BIGINT, tag STRING, ts BIGINT",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT,"
        " received_ts BIGINT"
    ),
    "movie_edits": (
        "edit_id BIGINT, movie_id BIGINT, title STRING, genres STRING, removed BOOLEAN,"
        " edited_ts BIGINT"
    ),
    "rating_lines": _RAW_LINES_SCHEMA,
    "movie_lines": _RAW_LINES_SCHEMA,
    "tag_lines": _RAW_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``ratings`` and ``movies`` tables, the first two arguments of most analyses."""
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table to ``data_dir``, sorted by ``ts`` if present so time filters can skip files."""
    if "ts" in df.columns:
        df = df.orderBy("ts", "user_id", "movie_id")
    df.write.parquet(f"{data_dir}/{name}.parquet")
