"""Learn personalised candidates from likes and evaluate them against a popularity baseline."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from reelrank.functions.scores import is_like
from reelrank.learning.factors import FactorSettings, factorise
from reelrank.learning.retrieval import best_unseen_movies
from reelrank.learning.splits import hold_out_seconds
from reelrank.operators.ranking import ranking_order, number_rows
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import checkpoint

LIKE_FACTOR_SETTINGS = FactorSettings(
    rank=8, iterations=6, regularisation=0.1, confidence=5.0
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CandidateEvaluation:
    """The model's recommendations, with model and baseline hit counts on held-out likes."""

    lists: DataFrame
    model_hits: int
    baseline_hits: int


def evaluate_user_candidates(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = 10,
    min_likes: int = 5,
    settings: FactorSettings = LIKE_FACTOR_SETTINGS,
) -> CandidateEvaluation:
    """Train on 80% of the ratings, recommend ``k`` unrated movies per user and count test hits.

    Only users with at least ``min_likes`` training likes get recommendations, which have the
    columns ``user_id, place, movie_id, score``.
    """
    training, test = hold_out_seconds(ratings, movies)
    seen = checkpoint(
        training.groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))
    )
    likes = seen.filter(is_like()).withColumn("liked", lit(1.0))
    user_vectors, movie_vectors = factorise(
        likes, "user_id", "movie_id", "liked", settings
    )
    active_users = likes.groupBy("user_id").count().filter(col("count") >= min_likes)
    users = checkpoint(user_vectors.join(active_users, "user_id", "left_semi"))

    candidates = best_unseen_movies(users, movie_vectors, seen, k)
    baseline = recommend_popular_unseen(users, likes, seen, k)
    held_out = checkpoint(
        test.filter(is_like()).select("user_id", "movie_id").distinct()
    )
    hits = [
        df.join(held_out, ["user_id", "movie_id"]).count()
        for df in (candidates, baseline)
    ]
    log.info("The model finds %d held-out likes and the popularity rule %d", *hits)
    return CandidateEvaluation(candidates, *hits)


def recommend_popular_unseen(
    users: DataFrame, likes: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Recommend the most liked unseen movies, using reciprocal rank as one factor for all users."""
    ranked_movies = number_rows(
        likes.groupBy("movie_id").count(), ranking_order("count")
    )
    return best_unseen_movies(
        users.select("user_id", array(lit(1.0)).alias("vector")),
        ranked_movies.select("movie_id", array(1 / col("place")).alias("vector")),
        seen,
        k,
        first_tier=100 * k,
    )


def learned_user_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten learned candidates for every user with at least five training likes."""
    return evaluate_user_candidates(*read_ratings_and_movies(spark, data_dir)).lists
