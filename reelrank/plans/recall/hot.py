"""Recall rule 3: rank trending (hot) movies by time-decayed votes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelrank.functions.calendar import HOUR, day_start
from reelrank.functions.scores import GRAVITY, gravity_score, span_hours
from reelrank.operators.aggregates import activity_aggs
from reelrank.operators.periods import filter_period
from reelrank.operators.ranking import ranking_order, top_k, top_k_per_group
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import checkpoint_with_metrics

HOT_SIZE = 100
# Start of the UTC hour covered by the standard reports, in epoch seconds.
REPORT_HOUR = day_start(date(2015, 3, 31)) + 9 * HOUR


def hot_score(gravity: float = GRAVITY) -> Column:
    """Score a movie's ``activity_aggs`` for a period, using its first-to-last event span as age."""
    return gravity_score("votes", span_hours(), gravity)


def hourly_hot(
    ratings: DataFrame,
    movies: DataFrame,
    hour_start: int,
    *,
    k: int = HOT_SIZE,
    gravity: float = GRAVITY,
) -> DataFrame:
    """Return the top ``k`` for the hour from ``hour_start`` as ``movie_id, place, hot_score``."""
    scored = (
        filter_period(ratings, hour_start)
        .groupBy("movie_id")
        .agg(*activity_aggs())
        .join(movies, "movie_id", "left_semi")
        .withColumn("hot_score", hot_score(gravity))
    )
    return top_k(scored, ranking_order("hot_score"), k).select(
        "movie_id", "place", "hot_score"
    )


def build_hot_lists(
    movie_activity: DataFrame,
    period_col: str,
    k: int = HOT_SIZE,
    gravity: float = GRAVITY,
) -> DataFrame:
    """Build a top-k list per ``period_col`` value from ``activity_aggs`` by period and movie."""
    scored = movie_activity.withColumn("hot_score", hot_score(gravity))
    ranked = top_k_per_group(scored, period_col, ranking_order("hot_score"), k)
    return ranked.select(period_col, "movie_id", "place", "hot_score")


def gravity_since_debut(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = HOT_SIZE,
    gravity: float = GRAVITY,
) -> DataFrame:
    """Rank trending new movies, returning ``movie_id, place, votes, age_hours, hot_score``.

    Each rating counts as one vote. Age is measured from a movie's first rating to the latest
    timestamp in the log, so the result does not depend on when the job runs.
    """
    movie_stats, metrics = checkpoint_with_metrics(
        ratings.filter(col("rating").isNotNull() & col("ts").isNotNull())
        .groupBy("movie_id")
        .agg(
            count("*").alias("votes"),
            F.min("ts").alias("debut"),
            F.max("ts").alias("last_ts"),
        )
        .join(movies, "movie_id", "left_semi"),
        ts=F.max("last_ts"),
    )
    with_age = movie_stats.withColumn(
        "age_hours", span_hours("debut", lit(metrics["ts"]))
    )
    scored = with_age.withColumn(
        "hot_score", gravity_score("votes", "age_hours", gravity)
    )
    ranked = top_k(scored, ranking_order("hot_score"), k)
    return ranked.select("movie_id", "place", "votes", "age_hours", "hot_score")


def hourly_hot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies of the report hour by gravity score."""
    return hourly_hot(*read_ratings_and_movies(spark, data_dir), REPORT_HOUR)


def gravity_since_debut_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by votes, decayed by the time since their first rating."""
    return gravity_since_debut(*read_ratings_and_movies(spark, data_dir))
