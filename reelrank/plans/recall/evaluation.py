"""Evaluate candidate lists by backtested recall and genre distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from reelrank.functions.scores import is_like
from reelrank.operators.aggregates import explode_genres, share_of_total
from reelrank.operators.joins import filter_known_movies
from reelrank.operators.periods import filter_before, filter_days
from reelrank.plans.profile.genres import genre_distribution
from reelrank.plans.recall.quality import apply_quality_filter
from reelrank.plans.recall.weekly import (
    WEEKLY_SIZE,
    latest_weeks,
    movie_weights,
    rank_weekly_movies,
    weekly_top,
)
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import materialize_local


def recall_backtest(
    ratings: DataFrame, movies: DataFrame, *, k: int = WEEKLY_SIZE
) -> DataFrame:
    """Backtest the weekly and quality lists, holding out the latest week as the test set.

    Returns ``list_name, list_size, like_count, hit_count, recall, user_hit_rate``.
    """
    test_week, previous_week = latest_weeks(ratings, movies, 2)
    weights = movie_weights(movies)
    weekly = materialize_local(
        rank_weekly_movies(ratings, weights, previous_week, k), k
    )
    quality = materialize_local(
        apply_quality_filter(weekly, filter_before(ratings, test_week)), k
    )
    positive_ratings = filter_known_movies(
        filter_days(ratings, test_week).filter(is_like()), weights
    )
    likes = positive_ratings.select("user_id", "movie_id").distinct()
    return evaluate_lists({"weekly": weekly, "quality": quality}, likes)


def evaluate_lists(
    candidate_lists: dict[str, DataFrame], likes: DataFrame
) -> DataFrame:
    """Evaluate named top-k lists against distinct ``user_id, movie_id`` likes in a single pass.

    ``recall`` is the fraction of likes covered by a list. ``user_hit_rate`` is the fraction of
    users with at least one liked movie in the list.
    """
    for name, candidates in candidate_lists.items():
        hit_flags = candidates.select("movie_id", lit(True).alias(name))
        likes = likes.join(broadcast(hit_flags), "movie_id", "left")
    user_counts = likes.groupBy("user_id").agg(
        count("*").alias("likes"),
        *[count(name).alias(name) for name in candidate_lists],
    )
    metric_structs = [
        struct(
            lit(name).alias("list_name"),
            lit(candidates.count()).cast("long").alias("list_size"),
            zeroifnull(F.sum("likes")).alias("like_count"),
            zeroifnull(F.sum(name)).alias("hit_count"),
            try_divide(F.sum(name), F.sum("likes")).alias("recall"),
            try_divide(count_if(col(name) > 0), count("*")).alias("user_hit_rate"),
        )
        for name, candidates in candidate_lists.items()
    ]
    return user_counts.agg(array(*metric_structs).alias("outcomes")).select(
        inline("outcomes")
    )


def candidate_genre_mix(
    ratings: DataFrame, movies: DataFrame, *, k: int = WEEKLY_SIZE
) -> DataFrame:
    """Compare each genre's share of the weekly list with its share of all ratings.

    Returns ``genre, candidate_count, candidate_pct, rating_pct``.
    """
    candidates = movies.join(
        broadcast(weekly_top(ratings, movies, k=k)), "movie_id", "left_semi"
    )
    counts = (
        explode_genres(candidates)
        .groupBy("genre")
        .agg(count("*").alias("candidate_count"))
    )
    return (
        genre_distribution(ratings, movies)
        .join(counts, "genre", "left")
        .fillna({"candidate_count": 0})
        .select(
            "genre",
            "candidate_count",
            share_of_total(counts, "candidate_count").alias("candidate_pct"),
            col("share_pct").alias("rating_pct"),
        )
    )


def recall_backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of the previous week's lists against the latest week's likes."""
    return recall_backtest(*read_ratings_and_movies(spark, data_dir))


def candidate_genre_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the genre distribution of the weekly top 500 with that of all ratings."""
    return candidate_genre_mix(*read_ratings_and_movies(spark, data_dir))
