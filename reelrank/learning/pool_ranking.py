"""Learn a per-user ranking of the rule-based candidate pool.

A snapshot is a point-in-time view of the pool and the user features. The model is fitted on a
historical snapshot with the following week's likes as labels, which prevents label leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.calendar import HOUR, day_start
from reelrank.functions.genres import split_genres
from reelrank.functions.scores import damped_bad_share, passes_quality
from reelrank.learning.logistic import LogisticModel, fit_logistic
from reelrank.learning.taste_segments import (
    compute_genre_mixes,
    aggregate_user_genres,
    genre_share_array,
)
from reelrank.mining.audiences import like_pairs
from reelrank.operators.aggregates import (
    repartition_cold_keys,
    quality_count_aggs,
    sum_aggs,
)
from reelrank.operators.batches import (
    Batches,
    to_matrix,
    top_k_per_row,
    rebatch,
    flatten_with_row_indices,
    map_batches,
)
from reelrank.operators.joins import filter_known_movies
from reelrank.operators.periods import filter_before, filter_days
from reelrank.operators.ranking import number_bounded_rows
from reelrank.operators.sizes import estimate_in_memory_partitions
from reelrank.plans.recall.hot import hourly_hot
from reelrank.plans.recall.pool import interleave_lists
from reelrank.plans.recall.weekly import (
    WEEKLY_SIZE,
    latest_weeks,
    movie_weights,
    rank_weekly_movies,
)
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    materialize_local,
)

FEATURES = (
    "rule_order",
    "week_rating",
    "hot_score",
    "bad_share",
    "genre_taste",
    "harshness",
)
# Baseline that reproduces the pool order by weighting only the rule_order feature.
RULE_ORDER_MODEL = LogisticModel(
    0.0, tuple(float(name == "rule_order") for name in FEATURES)
)

MAX_EXAMPLES = 400_000
_USERS_PER_BLOCK = 1024


@dataclass(frozen=True)
class CandidatePool:
    """A few hundred candidate movies in pool order, stored as arrays for vectorised scoring."""

    movie_ids: np.ndarray
    week_rating: np.ndarray
    hot_score: np.ndarray
    bad_share: np.ndarray
    genres: list[str]
    genre_shares: np.ndarray

    def holds_movie(self) -> Column:
        """Return a predicate that checks whether ``movie_id`` is in the pool."""
        return expr(f"movie_id IN ({', '.join(map(str, self.movie_ids)) or 'NULL'})")

    def features(self, users: pa.RecordBatch) -> list[np.ndarray]:
        """Compute ``FEATURES`` per movie or user-movie pair, for both training and ranking."""
        return [
            -np.log1p(np.arange(len(self.movie_ids))),
            np.log1p(self.week_rating),
            np.log1p(self.hot_score.clip(0)),
            self.bad_share,
            to_matrix(users["mix"]) @ self.genre_shares,
            users["bad_share"].to_numpy()[:, None] * self.bad_share,
        ]

    def marks(self, movie_lists: pa.ListArray) -> np.ndarray:
        """Return a user-by-movie boolean mask of the candidates in each user's list."""
        rows, movie_ids = flatten_with_row_indices(movie_lists)
        id_order = np.argsort(self.movie_ids)
        mask = np.zeros((len(movie_lists), len(self.movie_ids)), dtype=bool)
        mask[
            rows, id_order[np.searchsorted(self.movie_ids, movie_ids, sorter=id_order)]
        ] = True
        return mask


@dataclass(frozen=True)
class PoolSnapshot:
    """A candidate pool and ``user_id, mix, bad_share, seen`` for every user known at the time.

    Historical snapshots also have ``liked``: the candidates each user liked the following week.
    """

    pool: CandidatePool
    users: DataFrame

    def fit(self, max_examples: int = MAX_EXAMPLES) -> LogisticModel:
        """Fit a model that predicts whether a user likes an unseen candidate in the next week.

        Each (user, unseen movie) pair is an example. To stay within ``max_examples``, a class with
        more than half that many is downsampled by hash and reweighted to compensate.
        """
        users, totals = checkpoint_with_metrics(
            self.users, users=F.count("*"), likes=zeroifnull(F.sum(array_size("liked")))
        )
        counts = totals["users"] * len(self.pool.movie_ids), totals["likes"]
        sample_rates = [min(max_examples / 2 / max(count, 1), 1) for count in counts]
        examples = map_batches(
            users.withColumn("draw", xxhash64("user_id") / 2.0**64 + 0.5),
            partial(_sample_training_examples, pool=self.pool, shares=sample_rates),
            ", ".join(f"{name} DOUBLE" for name in (*FEATURES, "liked", "weight")),
        )
        weight = col("weight")
        return fit_logistic(
            examples, list(map(col, FEATURES)), col("liked") * weight, weight
        )

    def rank(self, model: LogisticModel, k: int, mark_likes: bool = False) -> DataFrame:
        """Rank each user's top ``k`` unseen movies: ``user_id, place, movie_id, pool_place, score``.

        For a historical snapshot, ``mark_likes`` adds the following week's ``liked`` label.
        """
        schema = (
            "user_id BIGINT, place INT, movie_id BIGINT, pool_place INT, score DOUBLE"
        )
        return map_batches(
            self.users,
            partial(
                _rank_candidates,
                pool=self.pool,
                model=model,
                k=k,
                mark_likes=mark_likes,
            ),
            f"{schema}, liked BOOLEAN" if mark_likes else schema,
        )


def snapshots(ratings: DataFrame, movies: DataFrame, count: int) -> list[PoolSnapshot]:
    """Build an end-of-week snapshot for each of the latest ``count`` weeks, latest first.

    Ratings are pre-aggregated once per movie, per user and per (user, genre), bucketed by ``age``
    in weeks. Each snapshot sums the buckets up to its cutoff.
    """
    weeks = latest_weeks(ratings, movies, count)
    cutoff_conditions = [
        col("ts") < day_start(min(week)) for week in weeks[:-1] if week
    ]
    age = sum(
        (when(condition, 1).otherwise(0) for condition in cutoff_conditions), lit(0)
    )
    with_age = ratings.withColumn("age", age)

    def filter_as_of(totals: DataFrame, index: int) -> DataFrame:
        return totals.filter(col("age") >= index)

    movie_totals = materialize(
        with_age.groupBy("movie_id", "age").agg(*quality_count_aggs())
    )
    histories = [ratings, *[filter_before(ratings, week) for week in weeks[:-1]]]
    pools = [
        _build_pool(history, movies, week, filter_as_of(movie_totals, index))
        for index, (history, week) in enumerate(zip(histories, weeks, strict=True))
    ]
    seen_aggs = [
        collect_set(when(pool.holds_movie(), col("movie_id"))).alias(f"seen_{index}")
        for index, pool in enumerate(pools)
    ]
    by_user = repartition_cold_keys(
        with_age.select("user_id", "movie_id", "rating", "age"), "user_id"
    )
    user_totals = materialize(
        by_user.groupBy("user_id", "age").agg(*quality_count_aggs(), *seen_aggs)
    )
    genre_counts = materialize(
        aggregate_user_genres(
            with_age.select("user_id", "movie_id", "age"), movies, "age"
        )
    )
    num_partitions = estimate_in_memory_partitions(genre_counts, genre_counts.count())

    def build_snapshot(index: int, pool: CandidatePool) -> PoolSnapshot:
        all_seen = flatten(collect_list(f"seen_{index}")).alias("seen")
        mixes = compute_genre_mixes(filter_as_of(genre_counts, index), num_partitions)
        users = (
            filter_as_of(user_totals, index)
            .repartition(num_partitions, "user_id")
            .groupBy("user_id")
            .agg(*sum_aggs("rating_count", "bad_count"), all_seen)
            .join(mixes.select("user_id", "mix"), "user_id", "left")
            .withColumns(
                {"mix": genre_share_array(pool.genres), "bad_share": damped_bad_share()}
            )
        )
        if index:
            likes = like_pairs(filter_days(ratings, weeks[index - 1]), movies)
            liked = collect_list("movie_id").alias("liked")
            user_likes = likes.filter(pool.holds_movie()).groupBy("user_id").agg(liked)
            users = users.join(user_likes, "user_id", "left")
        return PoolSnapshot(pool, users if len(pool.movie_ids) else users.limit(0))

    return [build_snapshot(index, pool) for index, pool in enumerate(pools)]


def train_and_rank_pool(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = 10,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train on the latest week's likes, then rank the current pool for every user."""
    current, previous = snapshots(ratings, movies, 2)
    return current.rank(previous.fit(max_examples), k)


def backtest_pool_ranking(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    k: int = 10,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train on the previous week and count the latest week's likes in each user's top ``k``.

    Returns ``ordering, user_count, hit_count`` for the ``learned`` and ``rules`` orderings.
    """
    _, test, training = snapshots(ratings, movies, 3)
    model, test = training.fit(max_examples), PoolSnapshot(
        test.pool, checkpoint(test.users)
    )

    def evaluate(name: str, ranker: LogisticModel) -> DataFrame:
        return test.rank(ranker, k, mark_likes=True).agg(
            lit(name).alias("ordering"),
            count_if(col("place") == 1).alias("user_count"),
            count_if("liked").alias("hit_count"),
        )

    return evaluate("learned", model).unionByName(evaluate("rules", RULE_ORDER_MODEL))


def _build_pool(
    history: DataFrame, movies: DataFrame, week: Sequence[date], totals: DataFrame
) -> CandidatePool:
    """Interleave the quality-filtered top movies of ``week`` with its last hour's hot list.

    Only that week of ``history`` is read. Bad-rating shares come from the per-movie ``totals``.
    """

    def add_quality_counts(candidates: DataFrame) -> DataFrame:
        joined = totals.join(broadcast(candidates), "movie_id")
        return joined.groupBy(*candidates.columns).agg(
            *sum_aggs("rating_count", "bad_count")
        )

    max_ts = (
        filter_known_movies(filter_days(history, week[:1]), movies)
        .agg(F.max("ts"))
        .first()[0]
        or 0
    )
    top = materialize_local(
        rank_weekly_movies(history, movie_weights(movies), week), WEEKLY_SIZE
    )
    filtered = number_bounded_rows(
        add_quality_counts(top).filter(passes_quality()), ["place"]
    ).select(*top.columns)
    merged = interleave_lists(filtered, hourly_hot(history, movies, max_ts + 1 - HOUR))
    pool_df = movies.join(broadcast(add_quality_counts(merged)), "movie_id").select(
        "pool_place",
        "movie_id",
        *[zeroifnull(name).alias(name) for name in ("week_rating", "hot_score")],
        damped_bad_share().alias("bad_share"),
        coalesce(split_genres(), array()).alias("pieces"),
    )
    pool_table = pool_df.toArrow().sort_by("pool_place")
    genre_lists = pool_table["pieces"].to_pylist()
    genres = sorted(set().union(*genre_lists))
    shares = [
        [names.count(genre) / max(len(names), 1) for names in genre_lists]
        for genre in genres
    ]
    return CandidatePool(
        *[
            pool_table[name].to_numpy()
            for name in ("movie_id", "week_rating", "hot_score", "bad_share")
        ],
        genres,
        np.array(shares).reshape(len(genres), len(genre_lists)),
    )


def _sample_training_examples(
    batches: Batches, pool: CandidatePool, shares: Sequence[float]
) -> Batches:
    """Yield weighted examples, sampled at the (negative, positive) rates given by ``shares``."""
    random_offsets = np.random.default_rng(0).random(len(pool.movie_ids))
    for users in rebatch(batches, _USERS_PER_BLOCK):
        liked = pool.marks(users["liked"])
        sample_rate = np.where(liked, shares[1], shares[0])
        is_sampled = (
            users["draw"].to_numpy()[:, None] + random_offsets
        ) % 1 < sample_rate
        keep_mask = is_sampled & ~pool.marks(users["seen"])
        columns = np.broadcast_arrays(*pool.features(users), liked, 1 / sample_rate)
        yield pa.record_batch(
            [column[keep_mask].astype(float) for column in columns],
            [*FEATURES, "liked", "weight"],
        )


def _rank_candidates(
    batches: Batches,
    pool: CandidatePool,
    model: LogisticModel,
    k: int,
    mark_likes: bool,
) -> Batches:
    for users in rebatch(batches, _USERS_PER_BLOCK):
        logits = model.intercept + sum(
            map(np.multiply, model.weights, pool.features(users))
        )
        logits[pool.marks(users["seen"])] = -np.inf
        rows, columns = top_k_per_row(logits, k)
        labels = (
            {"liked": pool.marks(users["liked"])[rows, columns]} if mark_likes else {}
        )
        yield pa.record_batch(
            {
                "user_id": users["user_id"].take(rows),
                "place": (
                    np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
                ).astype(np.int32),
                "movie_id": pool.movie_ids[columns],
                "pool_place": (columns + 1).astype(np.int32),
                "score": 1 / (1 + np.exp(-logits[rows, columns])),
                **labels,
            }
        )


def learned_pool_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten pool candidates, ranked by the learned model."""
    return train_and_rank_pool(*read_ratings_and_movies(spark, data_dir))


def pool_ranking_backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit counts of the learned and rule-based rankings on the latest week's likes."""
    return backtest_pool_ranking(*read_ratings_and_movies(spark, data_dir))
