"""Test the recall rules against hand-computed results for fifteen ratings."""

import logging
from datetime import date

import pytest

from reelrank.operators.periods import latest_days
from reelrank.plans.profile.facts import publish_facts
from reelrank.plans.profile.genres import genre_distribution
from reelrank.plans.profile.popularity import period_top
from reelrank.plans.recall.backfill import (
    quality_candidates_backfill,
    weekly_top_backfill,
)
from reelrank.plans.recall.hot import hourly_hot
from reelrank.plans.recall.personal import user_unseen_candidates
from reelrank.plans.recall.quality import quality_candidates
from reelrank.plans.recall.weekly import weekly_top
from tests.support import epoch, table, collect_tuples

MOVIES = [
    (1, "Alpha (2001)", "Action|Comedy|Drama"),
    (2, "Quiet, The (2002)", "Drama"),
    (3, 'Say "Hi", Bob (2003)', "Comedy|Sci-Fi"),
    (4, "Delta (2004)", "(unsorted)"),
    (5, "Écho (2005)", None),
    (6, "Unrated (2006)", "Western"),
]
RATINGS = [
    (3, 4, 1.0, epoch("2024-01-01T12:00:00")),
    (1, 2, 5.0, epoch("2024-01-02T12:00:00")),
    (2, 2, 1.5, epoch("2024-01-03T12:00:00")),
    (1, 1, 2.0, epoch("2024-01-04T23:30:00")),
    (2, 3, 4.0, epoch("2024-01-06T12:00:00")),
    (1, 4, 4.0, epoch("2024-01-07T12:00:00")),
    (3, 2, 5.0, epoch("2024-01-08T12:00:00")),
    (2, 4, 3.0, epoch("2024-01-10T08:59:59")),
    (4, 2, 4.0, epoch("2024-01-10T09:00:00")),
    (2, 1, 5.0, epoch("2024-01-10T09:10:00")),
    (1, 5, 5.0, epoch("2024-01-10T09:20:00")),
    (5, 2, 3.0, epoch("2024-01-10T09:30:00")),
    (3, 3, 0.5, epoch("2024-01-10T09:59:59")),
    (4, 4, 2.0, epoch("2024-01-10T10:00:00")),
    (1, 99, 5.0, epoch("2024-01-11T12:00:00")),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return table(spark, "ratings", RATINGS), table(spark, "movies", MOVIES)


def test_weekly_window_skips_gaps_and_unknown_movies_and_is_logged(inputs, caplog):
    assert [day.day for day in latest_days(*inputs)] == [10, 8, 7, 6, 4, 3, 2]
    with caplog.at_level(logging.INFO, "reelrank"):
        weekly_top(*inputs)
    assert "2024-01-10, 2024-01-08" in caplog.text


def test_weekly_top_weights_by_genre_count_and_breaks_ties_by_id(inputs):
    assert collect_tuples(weekly_top(*inputs)) == [
        (1, 1, 21.0),
        (2, 2, 18.5),
        (3, 3, 9.0),
        (4, 4, 9.0),
    ]


def test_unweighted_weekly_top_includes_movies_without_genres(inputs):
    result = collect_tuples(
        weekly_top(*inputs, genre_weighted=False), "movie_id", "week_rating"
    )
    assert result == [(2, 18.5), (4, 9.0), (1, 7.0), (5, 5.0), (3, 4.5)]


def test_weekly_top_respects_time_zone(inputs):
    result = weekly_top(*inputs, days=1, zone="Pacific/Honolulu")
    assert collect_tuples(result) == [(4, 1, 2.0)]


def test_quality_filter_uses_full_history(inputs):
    assert collect_tuples(quality_candidates(*inputs)) == [(1, 1, 21.0), (2, 2, 18.5)]
    assert collect_tuples(quality_candidates(*inputs, bad_max=1.5)) == [(1, 1, 21.0)]


def test_removed_candidates_are_not_replaced(inputs):
    assert collect_tuples(quality_candidates(*inputs, genre_weighted=False, k=2)) == [
        (2, 1, 18.5)
    ]


def test_hourly_hot_covers_exactly_one_hour(inputs):
    result = collect_tuples(hourly_hot(*inputs, epoch("2024-01-10T09:00")))
    assert [movie for movie, _, _ in result] == [2, 1, 5, 3]
    expected_scores = [1.153079457, 1.148698355, 1.148698355, -0.143587294]
    assert [score for _, _, score in result] == pytest.approx(expected_scores)


def test_period_top_includes_end_date(inputs):
    result = period_top(*inputs, date(2024, 1, 1), date(2024, 1, 7))
    assert collect_tuples(result) == [
        (2, 0, 6.5),
        (4, 1, 5.0),
        (3, 2, 4.0),
        (1, 3, 2.0),
    ]


def test_genre_counts_match_published_facts(spark, inputs, tmp_path):
    publish_facts(*inputs, tmp_path)
    fact_counts = spark.sql(
        "SELECT genre, count(*) AS facts FROM rating_facts GROUP BY genre"
    )
    expected = {"Drama": 7, "Comedy": 4, "(unsorted)": 4, "Action": 2, "Sci-Fi": 2}
    assert dict(collect_tuples(fact_counts)) == expected
    assert (
        dict(collect_tuples(genre_distribution(*inputs), "genre", "rating_count"))
        == expected
    )


@pytest.mark.parametrize(
    ("backfill", "rule"),
    [
        (weekly_top_backfill, weekly_top),
        (quality_candidates_backfill, quality_candidates),
    ],
)
def test_backfill_matches_point_in_time_rule_output(inputs, backfill, rule):
    ratings, movies = inputs
    expected = rule(
        ratings.filter(ratings.ts < epoch("2024-01-08")), movies, days=3, k=2
    )
    backfilled = backfill(ratings, movies, days=3, k=2).filter("as_of = '2024-01-07'")
    assert (
        collect_tuples(backfilled.orderBy("place"), *expected.columns)
        == collect_tuples(expected)
        != []
    )


def test_heavy_user_gets_low_ranked_unseen_candidates(spark):
    movies = table(spark, "movies", [(movie, "", "Saga") for movie in range(1, 201)])
    base_rows = [(1, movie, 4.0, 0) for movie in range(1, 201)]
    heavy_user_rows = [
        (2, movie, None, None) for movie in range(1, 201) if movie not in (64, 65, 200)
    ]
    result = user_unseen_candidates(
        table(spark, "ratings", base_rows + heavy_user_rows), movies
    )
    assert sorted(collect_tuples(result)) == [
        (2, 64, 1, 4.0),
        (2, 65, 2, 4.0),
        (2, 200, 3, 4.0),
    ]
