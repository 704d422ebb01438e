"""Test co-like similarity and frequent itemset mining against brute-force results."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from reelrank.mining import co_likes, liked_sets
from reelrank.mining.co_likes import find_co_liked_movies
from reelrank.mining.liked_sets import find_frequent_liked_sets, split_long_tails
from tests.support import collect_multiset, table, collect_tuples


def liked(spark, baskets: list[set[int]]):
    """Build ratings and movies in which user i likes the movies in ``baskets[i]``.

    Includes duplicate likes and ratings of an unknown movie, neither of which should be counted.
    """
    likes = [
        (user, movie, 4.0, None)
        for user, basket in enumerate(baskets)
        for movie in basket
    ]
    unmatched_ratings = [(user, 9999, 5.0, 1) for user in range(len(baskets))]
    movies = [(movie, None, None) for movie in set().union(*baskets)]
    return table(spark, "ratings", likes * 2 + unmatched_ratings), table(
        spark, "movies", movies
    )


def users_by_movie(baskets: list[set[int]]) -> dict[int, set[int]]:
    movie_users = defaultdict(set)
    for user, basket in enumerate(baskets):
        for movie in basket:
            movie_users[movie].add(user)
    return movie_users


def brute_force_neighbours(baskets: list[set[int]]) -> list[tuple]:
    movie_users = users_by_movie(baskets)
    expected = []
    for movie, users in movie_users.items():
        overlap = {
            other: len(users & movie_users[other])
            for other in movie_users
            if other != movie
        }
        ranked = sorted(
            (other for other in overlap if overlap[other] >= 3),
            key=lambda other: (
                -Fraction(overlap[other] ** 2, len(movie_users[other])),
                other,
            ),
        )
        for rank, other in enumerate(ranked[:4], 1):
            cosine = overlap[other] / math.sqrt(len(users) * len(movie_users[other]))
            expected.append((movie, other, rank, overlap[other], cosine))
    return sorted(expected)


@pytest.mark.parametrize("heavy_likes", [1000, 70, 30, 1])
def test_neighbours_do_not_depend_on_heavy_user_threshold(spark, heavy_likes):
    rng = Random(3)
    heavy_baskets = [set(rng.sample(range(80), size)) for size in (80, 75, 70, 60, 40)]
    baskets = heavy_baskets + [
        set(rng.sample(range(50), rng.randint(1, 7))) for _ in range(90)
    ]
    result = find_co_liked_movies(*liked(spark, baskets), k=4, heavy_likes=heavy_likes)
    assert sorted(collect_tuples(result)) == brute_force_neighbours(baskets)


def test_large_basket_is_split_across_partitions(spark):
    chunks = split_long_tails(
        table(spark, "tail ARRAY<BIGINT>", [(list(range(2000)),)])
    )
    partition_sizes = collect_multiset(
        chunks.selectExpr("spark_partition_id() AS task")
    )
    assert partition_sizes.total() == 32 and max(partition_sizes.values()) == 4


@pytest.mark.parametrize("heads_per_row", [64, 3])
def test_finds_frequent_itemsets_of_every_size(spark, monkeypatch, heads_per_row):
    monkeypatch.setattr(liked_sets, "HEADS_PER_ROW", heads_per_row)
    rng = Random(4)
    baskets = [
        {movie for movie in range(4, 14) if rng.random() < 0.6} for _ in range(100)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / 100)
        for itemset, count in counts.items()
        if count >= 7
    ]
    result = find_frequent_liked_sets(
        *liked(spark, baskets), min_users=2, min_support=0.07
    )
    assert max(size for _, size, _, _ in expected) >= 6
    assert sorted(collect_tuples(result)) == sorted(expected)


def test_non_hot_user_candidates_are_exploded_after_last_shuffle(
    spark, monkeypatch, capsys
):
    inputs = liked(spark, [{1, 2, 3}] * 3 + [{1}, {1, 2}])
    results = []
    for hot_keys in ([4], []):
        monkeypatch.setattr(
            co_likes,
            "hot_values",
            lambda *_, hot_keys=hot_keys, **__: hot_keys,
            raising=False,
        )
        candidates = co_likes.user_co_liked_candidates(*inputs)
        results.append(
            sorted(
                collect_tuples(candidates, "user_id", "movie_id", "place", "like_count")
            )
        )
    assert results[0] == results[1] == [(3, 2, 1, 1), (3, 3, 2, 1), (4, 3, 1, 2)]
    candidates.explain()
    assert "Generate" in capsys.readouterr().out.partition("Exchange")[0]
