"""Previews and data quality checks for the three input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from reelrank.functions.genres import split_genres
from reelrank.operators.aggregates import sum_aggs
from reelrank.operators.ranking import top_k
from reelrank.sources.tables import read_ratings_and_movies, read_table

PREVIEW_ROWS = 5


def preview(
    df: DataFrame, order_by: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last, with a zero-based ``slot``."""
    return top_k(
        df, [asc_nulls_last(name) for name in order_by], limit, "slot", first=0
    )


def preview_inputs(
    ratings: DataFrame, movies: DataFrame, tags: DataFrame, *, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Union the first rows of each input, with ``table_name`` identifying the source."""
    previews = {
        "ratings": preview(ratings, ["user_id", "movie_id", "ts", "rating"], limit),
        "movies": preview(movies, ["movie_id"], limit),
        "movie_tags": preview(tags, ["user_id", "movie_id", "ts", "tag"], limit),
    }
    labelled = [df.withColumn("table_name", lit(name)) for name, df in previews.items()]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    ).select(
        "table_name",
        "slot",
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "title",
        "genres",
        "tag",
    )


def log_integrity_audit(
    ratings: DataFrame, movies: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count rows the rules silently drop or double-count: ``table_name, check_name, row_count``."""
    return (
        _audit_log("ratings", ratings, "rating", movies)
        .unionByName(_audit_log("movie_tags", tags, "tag", movies))
        .unionByName(_audit_catalogue(movies, ratings))
    )


def _audit_log(
    table_name: str, df: DataFrame, value_col: str, movies: DataFrame
) -> DataFrame:
    """Audit a log in one scan, aggregating by distinct row, then user-movie pair, then movie."""
    distinct_rows = df.groupBy("user_id", "movie_id", value_col, "ts").agg(
        count("*").alias("rows")
    )
    per_user_movie = distinct_rows.groupBy("user_id", "movie_id").agg(
        *sum_aggs("rows"),
        count("*").alias("distinct_rows"),
        _count_rows_where(col(value_col).isNull()).alias("null_value"),
        _count_rows_where(col("ts").isNull()).alias("null_ts"),
    )
    per_movie = per_user_movie.groupBy("movie_id").agg(
        *sum_aggs("rows", "distinct_rows", "null_value", "null_ts"),
        count("*").alias("pairs"),
    )
    return _run_checks(
        table_name,
        per_movie.join(
            movies.select("movie_id", lit(True).alias("known")), "movie_id", "left"
        ),
        total=F.sum("rows"),
        null_value=F.sum("null_value"),
        null_ts=F.sum("null_ts"),
        unknown_movie=_count_rows_where(col("known").isNull()),
        extra_copies=F.sum("rows") - F.sum("distinct_rows"),
        extra_pair_rows=F.sum("rows") - F.sum("pairs"),
    )


def _audit_catalogue(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    rated_movies = ratings.select("movie_id", lit(True).alias("rated")).distinct()
    genres = split_genres()
    return _run_checks(
        "movies",
        movies.join(rated_movies, "movie_id", "left"),
        total=count("*"),
        null_title=count_if(col("title").isNull()),
        null_genres=count_if(col("genres").isNull()),
        odd_genres=count_if(
            array_contains(genres, "") | (array_distinct(genres) != genres)
        ),
        never_rated=count_if(col("rated").isNull()),
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")))


def _run_checks(table_name: str, df: DataFrame, **checks: Column) -> DataFrame:
    """Evaluate named aggregates and return one row per check, even if ``df`` is empty."""
    counts = df.agg(*[zeroifnull(check).alias(name) for name, check in checks.items()])
    labelled = counts.withColumn("table_name", lit(table_name))
    return labelled.unpivot("table_name", list(checks), "check_name", "row_count")


def input_previews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the ratings, the catalogue and the tags."""
    tags = read_table(spark, data_dir, "movie_tags")
    return preview_inputs(*read_ratings_and_movies(spark, data_dir), tags)


def log_integrity_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of nulls, unknown movies and duplicates in the three inputs."""
    tags = read_table(spark, data_dir, "movie_tags")
    return log_integrity_audit(*read_ratings_and_movies(spark, data_dir), tags)
