"""Test that the models beat simple baselines on held-out data without data leakage."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_size, expr

from reelrank.learning.bad_rating_risk import predict_bad_rating_risk
from reelrank.learning.logistic import area_under_roc
from reelrank.learning.pool_ranking import (
    train_and_rank_pool,
    backtest_pool_ranking,
    snapshots,
)
from reelrank.learning.taste_segments import segment_weekly_top, fit_taste_segments
from reelrank.learning.user_candidates import evaluate_user_candidates
from reelrank.sources.tables import read_ratings_and_movies
from tests.support import (
    collect_multiset,
    connect_duckdb,
    epoch,
    sample_dir,
    table,
    collect_tuples,
)

VALID_RATINGS_SQL = (
    "(FROM ratings SEMI JOIN movies USING (movie_id) WHERE rating + ts IS NOT NULL)"
)


@pytest.fixture(scope="module")
def sample(spark):
    return read_ratings_and_movies(spark, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return read_ratings_and_movies(spark, messy_dir)


@pytest.fixture(scope="module")
def two_camps(spark):
    """Build two user groups: even IDs like even (Saga) movies, odd IDs like odd (Farce) movies."""
    rng = np.random.default_rng(3)
    likes = [
        (user, int(2 * movie_index + user % 2), 5.0, 5 * position + 1)
        for user in range(80)
        for position, movie_index in enumerate(rng.permutation(20)[:12])
    ]
    edge_case_rows = [
        *likes[:30],
        (0, 999, 5.0, 1),
        (1, 1, None, None),
        (500, 0, 0.5, 6),
    ]
    movies = [(movie, None, "Farce" if movie % 2 else "Saga|") for movie in range(40)]
    return table(spark, "ratings", likes + edge_case_rows), table(
        spark, "movies", movies
    )


@pytest.fixture(scope="module")
def sql():
    return connect_duckdb(sample_dir("sf0.01")).sql


def make_vectors(spark, key: str, matrix: np.ndarray):
    return table(
        spark, f"{key} BIGINT, vector ARRAY<FLOAT>", enumerate(matrix.tolist())
    )


def invert_ratings(ratings, condition: str):
    """Invert the rating scale for rows that match ``condition``."""
    return ratings.withColumn("rating", expr(f"if({condition}, 5.5 - rating, rating)"))


def collect_by_user_movie(df, value_col: str) -> dict:
    return {(row.user_id, row.movie_id): row[value_col] for row in df.collect()}


def test_learned_candidates_are_unseen_personalized_and_competitive_with_baseline(
    sample, sql
):
    evaluation = evaluate_user_candidates(*sample)
    seen = defaultdict(set)
    user_likes = defaultdict(int)
    movie_likes = defaultdict(int)
    for user, movie, max_rating in sql(
        f"SELECT user_id, movie_id, max(rating) FROM {VALID_RATINGS_SQL} WHERE ts % 5 > 0 GROUP BY ALL"
    ).fetchall():
        seen[user].add(movie)
        if max_rating >= 4:
            user_likes[user] += 1
            movie_likes[movie] += 1
    popular = sorted(movie_likes, key=lambda movie: (-movie_likes[movie], movie))
    baseline = {
        user: [movie for movie in popular if movie not in seen[user]][:10]
        for user in user_likes
        if user_likes[user] >= 5
    }
    learned = defaultdict(set)
    for user, movie in collect_tuples(evaluation.lists, "user_id", "movie_id"):
        learned[user].add(movie)
    held_out = sql(
        f"SELECT user_id, movie_id FROM {VALID_RATINGS_SQL} WHERE ts % 5 = 0 AND rating >= 4"
    )
    hits = [
        sum(
            movie in candidates_by_user.get(user, ())
            for user, movie in held_out.distinct().fetchall()
        )
        for candidates_by_user in (learned, baseline)
    ]

    assert learned.keys() == baseline.keys()
    assert all(
        len(candidates & movie_likes.keys() - seen[user]) == 10
        for user, candidates in learned.items()
    )
    assert sum(learned[user] != set(baseline[user]) for user in learned) > 0.9 * len(
        learned
    )
    assert hits == [evaluation.model_hits, evaluation.baseline_hits]
    assert evaluation.model_hits > 0.8 * evaluation.baseline_hits


def test_risk_scores_separate_bad_ratings_and_are_calibrated(sample):
    scored = predict_bad_rating_risk(*sample)
    result = scored.toPandas()
    bad_scores = result.risk[result.is_bad].to_numpy()
    good_scores = result.risk[~result.is_bad].to_numpy()
    auc = (np.sign(bad_scores[:, None] - good_scores).mean() + 1) / 2
    assert auc > 0.65 and area_under_roc(scored, "is_bad", "risk") == pytest.approx(
        auc, abs=1e-3
    )
    assert (
        result.risk.between(0, 1).all()
        and 0.7 < result.risk.mean() / result.is_bad.mean() < 1.4
    )


def test_latest_week_ratings_do_not_leak_into_risk_scores(messy):
    ratings, movies = messy
    original = predict_bad_rating_risk(ratings, movies)
    perturbed = predict_bad_rating_risk(
        invert_ratings(ratings, f"ts >= {epoch('2015-03-27')}"), movies
    )
    assert collect_by_user_movie(perturbed, "risk") == pytest.approx(
        collect_by_user_movie(original, "risk")
    )


def test_segments_have_low_inertia_and_exact_centroid_distances(sample, sql):
    segments = fit_taste_segments(*sample)
    members = segments.members.toPandas().set_index("user_id").sort_index()
    facts = sql("""
        SELECT user_id, row_count, unnest(string_split(genres, '|')) AS genre
        FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS row_count
            FROM ratings JOIN movies USING (movie_id) WHERE genres IS NOT NULL
        )
        WHERE row_count >= 10
    """).df()
    genre_shares = (
        facts.groupby("user_id")
        .genre.value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    centroids = genre_shares.groupby(members.segment).mean()
    distances = np.linalg.norm(
        genre_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert members.row_count.equals(facts.groupby("user_id").row_count.first())
    assert list(centroids.index) == list(range(8))
    np.testing.assert_allclose(
        members.distance, distances[range(len(members)), members.segment]
    )
    for segment, genre, coordinate in collect_tuples(segments.centres):
        assert coordinate == pytest.approx(centroids.loc[segment, genre])
    assert (distances.argmin(axis=1) == members.segment).mean() > 0.97
    assert (members.distance**2).sum() < 0.7 * (
        (genre_shares - genre_shares.mean()) ** 2
    ).to_numpy().sum()


def test_segments_recover_two_user_groups(two_camps):
    members = collect_tuples(
        fit_taste_segments(*two_camps).members, "user_id", "segment", "distance"
    )
    assert len(members) == 80 and max(distance for _, _, distance in members) < 1e-6
    assert len({(user % 2, segment) for user, segment, _ in members}) == 2


def test_segments_separate_users_differing_only_in_rare_genres(spark):
    common = [
        (movie, None, "|".join(f"g{8 * movie + i}" for i in range(8)))
        for movie in range(40)
    ]
    rare = [(100 + group, None, f"rare{group}") for group in range(8)]
    ratings = [
        (u, m, 4.0, 1) for u in range(160) for m in [*range(40), *[100 + u % 8] * 5]
    ]
    result = fit_taste_segments(
        table(spark, "ratings", ratings), table(spark, "movies", common + rare)
    )
    groups = {
        (user % 8, segment)
        for user, segment in collect_tuples(result.members, "user_id", "segment")
    }
    assert len(groups) == len({segment for _, segment in groups}) == 8


def test_segment_weekly_top_counts_only_member_ratings_in_latest_week(spark):
    week_rows = [(3, 1, 1.0, day * 86400) for day in range(1, 8)]
    member_rows = [
        (1, 1, 5.0, 0),
        (1, 1, 2.0, 86400),
        (1, 2, 4.0, 86400),
        (2, 2, None, 86400),
    ]
    result = segment_weekly_top(
        table(spark, "ratings", [*week_rows, *member_rows, (1, 99, 5.0, 86400)]),
        table(spark, "movies", [(1, "", None), (2, "", "Saga")]),
        table(spark, "user_id BIGINT, segment INT", [(1, 0), (2, 1)]),
    )
    assert sorted(collect_tuples(result)) == [
        (0, 1, 2, 2.0),
        (0, 2, 1, 4.0),
        (1, 2, 1, None),
    ]


def test_learned_ranking_beats_rules_on_next_week_likes(sample):
    hits = dict(collect_tuples(backtest_pool_ranking(*sample), "ordering", "hit_count"))
    assert hits["learned"] > hits["rules"] > 0


def test_pool_rankings_are_sorted_and_exclude_seen_movies(messy):
    result = train_and_rank_pool(*messy).toPandas().sort_values(["user_id", "place"])
    assert not set(zip(result.user_id, result.movie_id)) & set(
        collect_multiset(messy[0], "user_id", "movie_id")
    )
    assert result.score.between(0, 1).all() and result.place.max() == 10
    for _, candidates in result.groupby("user_id"):
        assert list(candidates.place) == list(range(1, len(candidates) + 1))
        assert (
            candidates.score.is_monotonic_decreasing and candidates.movie_id.is_unique
        )


@pytest.mark.parametrize("max_examples", [20_000, 10**9])
def test_pool_scores_sum_to_total_like_count(spark, max_examples):
    _, snapshot = snapshots(*read_ratings_and_movies(spark, sample_dir("sf0.001")), 2)
    like_count = snapshot.users.agg(
        F.sum(array_size(array_except("liked", "seen")))
    ).first()[0]
    scored = snapshot.rank(snapshot.fit(max_examples), k=len(snapshot.pool.movie_ids))
    assert scored.agg(F.sum("score")).first()[0] == pytest.approx(like_count, rel=0.15)
