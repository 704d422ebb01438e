"""Recall rule 2: remove movies with a high share of bad ratings from the weekly list.

The share is computed over a movie's full rating history. Removed movies are not replaced.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from reelrank.functions.calendar import UTC
from reelrank.functions.scores import (
    BAD_MAX,
    MAX_BAD_PCT,
    is_bad,
    passes_quality,
    percent,
)
from reelrank.operators.aggregates import quality_count_aggs
from reelrank.operators.periods import WEEK_DAYS
from reelrank.operators.ranking import number_bounded_rows
from reelrank.plans.recall.weekly import WEEKLY_SIZE, weekly_top
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import checkpoint_with_metrics, materialize_local

log = logging.getLogger(__name__)


def apply_quality_filter(
    candidates: DataFrame,
    ratings: DataFrame,
    bad_max: float = BAD_MAX,
    max_pct: float = MAX_BAD_PCT,
) -> DataFrame:
    """Filter a top-k list by the quality threshold and renumber ``place`` consecutively.

    The list is broadcast, so only ratings of candidate movies are aggregated and shuffled.
    """
    filtered = (
        ratings.select("movie_id", "rating")
        .join(broadcast(candidates), "movie_id")
        .groupBy(*candidates.columns)
        .agg(*quality_count_aggs(bad_max))
        .filter(passes_quality(max_pct=max_pct))
    )
    return number_bounded_rows(filtered, ["place"]).select(*candidates.columns)


def quality_candidates(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = WEEKLY_SIZE,
    days: int = WEEK_DAYS,
    genre_weighted: bool = True,
    bad_max: float = BAD_MAX,
    max_pct: float = MAX_BAD_PCT,
    zone: str = UTC,
) -> DataFrame:
    """Return the quality-filtered weekly top ``k`` as ``movie_id, place, week_rating``."""
    candidates = weekly_top(
        ratings, movies, k=k, days=days, genre_weighted=genre_weighted, zone=zone
    )
    return apply_quality_filter(candidates, ratings, bad_max, max_pct)


def movie_bad_share(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    bad_max: float = BAD_MAX,
    max_pct: float = MAX_BAD_PCT,
) -> DataFrame:
    """Return ``movie_id, rating_count, bad_count, bad_pct, passes`` for each rated movie."""
    return (
        ratings.groupBy("movie_id")
        .agg(*quality_count_aggs(bad_max))
        .join(movies, "movie_id", "left_semi")
        .withColumn("bad_pct", percent("bad_count", "rating_count"))
        .withColumn("passes", passes_quality(max_pct=max_pct))
    )


def candidate_verdicts(
    ratings: DataFrame, movies: DataFrame, *, k: int = WEEKLY_SIZE
) -> DataFrame:
    """Return the weekly list in rank order, with each movie's :func:`movie_bad_share` result."""
    candidates = broadcast(materialize_local(weekly_top(ratings, movies, k=k), k))
    quality_stats = movie_bad_share(
        ratings.join(candidates, "movie_id", "left_semi"), candidates
    )
    return candidates.join(quality_stats, "movie_id").orderBy("place")


def quality_threshold_sweep(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    bad_maxes: Sequence[float] = (0.5, 1.0, 1.5, 2.0),
    max_pcts: Sequence[int] = (1, 2, 5, 10),
    k: int = WEEKLY_SIZE,
) -> DataFrame:
    """Count the weekly candidates that pass each threshold combination, in one pass over history.

    Returns ``bad_max, max_pct, kept_count, removed_count``.
    """
    thresholds = {f"bad_{index}": bad_max for index, bad_max in enumerate(bad_maxes)}
    candidate_stats = (
        ratings.join(
            broadcast(weekly_top(ratings, movies, k=k)), "movie_id", "left_semi"
        )
        .groupBy("movie_id")
        .agg(
            count("rating").alias("rating_count"),
            *[
                count_if(is_bad(bad_max=cutoff)).alias(name)
                for name, cutoff in thresholds.items()
            ],
        )
    )
    metric_structs = [
        struct(
            lit(bad_max).alias("bad_max"),
            lit(max_pct).alias("max_pct"),
            count_if(passes_quality(name, max_pct=max_pct)).alias("kept_count"),
        )
        for name, bad_max in thresholds.items()
        for max_pct in max_pcts
    ]
    return (
        candidate_stats.agg(
            array(*metric_structs).alias("outcomes"), count("*").alias("listed")
        )
        .select(inline("outcomes"), "listed")
        .withColumn("removed_count", col("listed") - col("kept_count"))
        .drop("listed")
    )


def quality_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 500, excluding movies with over 5% bad ratings."""
    candidates = quality_candidates(*read_ratings_and_movies(spark, data_dir))
    checkpointed, metrics = checkpoint_with_metrics(candidates, count=count("*"))
    log.info("%d candidates pass the quality filter", metrics["count"])
    return checkpointed


def movie_bad_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's share of bad ratings and whether it is within the 5% threshold."""
    return movie_bad_share(*read_ratings_and_movies(spark, data_dir))


def candidate_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 500 with each movie's quality metrics and pass/fail result."""
    return candidate_verdicts(*read_ratings_and_movies(spark, data_dir))


def quality_threshold_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weekly candidates that pass each of 16 quality threshold combinations."""
    return quality_threshold_sweep(*read_ratings_and_movies(spark, data_dir))
