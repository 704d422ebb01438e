"""Detect spikes in bad ratings, which can cause a movie to fail the quality filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, try_divide

from reelrank.functions.calendar import UTC, event_date
from reelrank.functions.scores import damped_bad_share
from reelrank.operators.aggregates import quality_count_aggs
from reelrank.operators.ranking import exclusive_running_sum
from reelrank.sources.tables import read_ratings_and_movies, read_table


def bad_rating_waves(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    min_bad_count: int = 5,
    min_z_score: float = 4.0,
    zone: str = UTC,
) -> DataFrame:
    """Find dates when a movie received far more bad ratings than its prior history predicts.

    Returns ``movie_id, rating_date, rating_count, bad_count, expected_bad, surprise``, where
    ``surprise`` is the z-score of ``bad_count`` under a binomial model.
    """
    daily_counts = (
        ratings.filter(col("ts").isNotNull())
        .groupBy("movie_id", event_date("ts", zone).alias("rating_date"))
        .agg(*quality_count_aggs())
    )
    count_cols = ("bad_count", "rating_count")
    prior_counts = (
        exclusive_running_sum(name, "rating_date", ["movie_id"]) for name in count_cols
    )
    baseline_rate = col("usual_share")
    expected = col("rating_count") * baseline_rate
    z_score = try_divide(
        col("bad_count") - expected, sqrt(expected * (1 - baseline_rate))
    )
    return (
        daily_counts.withColumn("usual_share", damped_bad_share(*prior_counts))
        .select(
            *daily_counts.columns,
            expected.alias("expected_bad"),
            z_score.alias("surprise"),
        )
        .filter((col("bad_count") >= min_bad_count) & (col("surprise") >= min_z_score))
        .join(movies.select("movie_id"), "movie_id")
    )


def bad_rating_waves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in bad ratings by movie and date across the rating log and the live feed."""
    ratings, movies = read_ratings_and_movies(spark, data_dir)
    events = read_table(spark, data_dir, "rating_feed").distinct()
    return bad_rating_waves(
        ratings.unionByName(events.select(*ratings.columns)), movies
    )
