"""Exact, level-wise frequent itemset mining over users' liked movies.

Each intermediate row is a frequent itemset that one user likes, with a ``tail`` of that user's
movies that could still extend it. Tails are sorted by ascending like count, so that popular movies,
which appear in the most baskets, have the fewest candidate extensions.

Tails contain only frequent movies. There are at most (mean likes per user) / ``min_support`` of
those, regardless of the log's size or any one user's activity. That bounds both the tail length and
the size of each task's partial aggregate before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from reelrank.mining.audiences import like_pairs
from reelrank.operators.joins import join_lookup
from reelrank.operators.sizes import estimate_partitions
from reelrank.session import shuffle_partitions
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import checkpoint, checkpoint_with_metrics, materialize

MIN_USERS = 20
MIN_SUPPORT = 0.0005
# Maximum number of tail movies that a single task expands per row.
HEADS_PER_ROW = 64


def find_frequent_liked_sets(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    min_users: int = MIN_USERS,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Return ``movie_ids, set_size, user_count, support`` for frequent itemsets of size 2 or more.

    An itemset is frequent if all of its movies are liked together by at least ``min_users`` users
    and by at least ``min_support`` of the users with any likes.
    """
    num_users, _, itemsets = _mine_frequent_itemsets(
        ratings, movies, min_users, min_support
    )
    return itemsets.select(
        _format_itemset("members").alias("movie_ids"),
        size("members").alias("set_size"),
        "user_count",
        try_divide("user_count", lit(num_users)).alias("support"),
    )


def liked_set_rules(
    ratings: DataFrame,
    movies: DataFrame,
    *,
    min_confidence: float = 0.5,
    min_users: int = MIN_USERS,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Derive association rules of the form ``liked_ids`` => ``movie_id`` from frequent itemsets.

    Returns ``liked_ids, movie_id, user_count, confidence, lift``. Confidence is the fraction of
    users liking all of ``liked_ids`` who also like the movie, and lift is confidence divided by
    the movie's support.
    """
    num_users, frequent_items, itemsets = _mine_frequent_itemsets(
        ratings, movies, min_users, min_support
    )
    antecedents = itemsets.toDF("premise", "premise_count").unionByName(
        frequent_items.select(
            array("movie_id").alias("premise"), col("fans").alias("premise_count")
        )
    )
    rules = (
        itemsets.withColumn("movie_id", explode("members"))
        .withColumn("premise", array_remove("members", col("movie_id")))
        .join(antecedents, "premise")
        .withColumn("confidence", col("user_count") / col("premise_count"))
        .filter(col("confidence") >= min_confidence)
    )
    return join_lookup(rules, frequent_items, "movie_id", derived=True).select(
        _format_itemset("premise").alias("liked_ids"),
        "movie_id",
        "user_count",
        "confidence",
        (col("confidence") * num_users / col("fans")).alias("lift"),
    )


def split_long_tails(df: DataFrame) -> DataFrame:
    """Explode a long ``tail`` into one suffix per ``HEADS_PER_ROW`` movies and repartition them."""
    is_long = size("tail") > HEADS_PER_ROW
    starts = sequence(lit(1), size("tail"), lit(HEADS_PER_ROW))
    suffixes = (
        df.filter(is_long)
        .withColumn("start", explode(starts))
        .withColumn("tail", F.slice("tail", col("start"), size("tail")))
        .drop("start")
    )
    repartitioned = suffixes.repartition(shuffle_partitions(df.sparkSession))
    return df.filter(~is_long).unionByName(repartitioned)


def _format_itemset(itemset_col: str) -> Column:
    return array_join(col(itemset_col).cast("array<string>"), ",")


def _mine_frequent_itemsets(
    ratings: DataFrame, movies: DataFrame, min_users: int, min_support: float
) -> tuple[int, DataFrame, DataFrame]:
    """Return the count of users with likes, frequent ``movie_id, fans`` and the larger itemsets."""
    likes = checkpoint(like_pairs(ratings, movies))
    num_users = likes.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(num_users * Fraction(str(min_support))))
    like_counts = likes.groupBy("movie_id").agg(count("*").alias("fans"))
    frequent_items = materialize(like_counts.filter(col("fans") >= min_count))
    baskets = (
        join_lookup(likes, frequent_items, "movie_id")
        .repartition(estimate_partitions(ratings), "user_id")
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct("fans", "movie_id")))["movie_id"].alias(
                "tail"
            )
        )
        .filter(size("tail") >= 2)
        .select("tail")
    )
    return (
        num_users,
        frequent_items,
        reduce(DataFrame.unionByName, _iter_itemsets_by_size(baskets, min_count)),
    )


def _iter_itemsets_by_size(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield ``members, user_count`` for frequent pairs, then triples, until none can be extended."""
    prefix_cols: list[str] = []
    df = checkpoint(baskets)
    while True:
        prefix_cols = [*prefix_cols, f"member_{len(prefix_cols)}"]
        heads = posexplode(F.slice("tail", 1, HEADS_PER_ROW)).alias(
            "position", prefix_cols[-1]
        )
        remaining_tail = F.slice("tail", col("position") + 2, size("tail")).alias(
            "tail"
        )
        extended = (
            split_long_tails(df).select("*", heads).select(*prefix_cols, remaining_tail)
        )
        frequent_itemsets = materialize(
            extended.select(*prefix_cols, explode("tail").alias("last"))
            .groupBy(*prefix_cols, "last")
            .agg(count("*").alias("user_count"))
            .filter(col("user_count") >= min_count)
        )
        sorted_items = sort_array(array(*prefix_cols, "last"))
        yield frequent_itemsets.select(sorted_items.alias("members"), "user_count")

        # Apriori pruning: a prefix can gain two more movies only if it is frequent with each alone.
        extensions = frequent_itemsets.groupBy(*prefix_cols).agg(
            collect_list("last").alias("allowed")
        )
        df, metrics = checkpoint_with_metrics(
            join_lookup(extended, extensions.filter(size("allowed") >= 2), prefix_cols)
            .select(*prefix_cols, array_intersect("tail", "allowed").alias("tail"))
            .filter(size("tail") >= 2),
            remaining=count("*"),
        )
        if not metrics["remaining"]:
            return


def frequent_liked_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movie itemsets liked by at least 20 users, with support of at least 0.05%."""
    return find_frequent_liked_sets(*read_ratings_and_movies(spark, data_dir))


def liked_set_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for candidate retrieval, with confidence of at least 0.5."""
    return liked_set_rules(*read_ratings_and_movies(spark, data_dir))
