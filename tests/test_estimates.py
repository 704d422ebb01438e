"""Test that sketch-based estimates stay within their documented error bounds."""

import pytest

from reelrank.plans.profile import estimates
from tests.support import connect_duckdb, sample_dir, collect_tuples


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    return sample_dir("sf0.1") if request.param == "sample" else messy_dir


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the keys match and the user count in the last column is within 5% or two users."""
    actual, expected = (
        {row[:-1]: row[-1] for row in rows} for rows in (actual, expected)
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_estimates_distinct_users_per_genre_and_year(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT genre, year(make_timestamp(ts * 1000000)), count(DISTINCT user_id)
        FROM (SELECT *, unnest(string_split(genres, '|')) AS genre FROM movies)
        JOIN ratings USING (movie_id) WHERE ts IS NOT NULL GROUP BY ALL
    """)
    assert_close(
        collect_tuples(estimates.genre_audience_query(spark, data_dir)),
        expected.fetchall(),
    )


def test_estimates_distinct_users_per_rolling_week(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        WITH visits AS (
            SELECT user_id, make_timestamp(ts * 1000000)::DATE AS day,
                   dense_rank() OVER (ORDER BY ts // 86400) AS number
            FROM ratings JOIN movies USING (movie_id) WHERE ts IS NOT NULL
        )
        SELECT ends.day, count(DISTINCT visits.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day, number FROM visits) AS ends
        JOIN visits ON visits.number BETWEEN ends.number - 6 AND ends.number
        GROUP BY ends.day
    """)
    assert_close(
        collect_tuples(estimates.weekly_audience_query(spark, data_dir)),
        expected.fetchall(),
    )


def test_finds_all_heavy_hitters_and_excludes_infrequent_movies(spark, data_dir):
    exact_counts = dict(
        connect_duckdb(data_dir)
        .sql("SELECT movie_id, count(*) FROM ratings GROUP BY 1")
        .fetchall()
    )
    total = sum(exact_counts.values())
    actual = collect_tuples(estimates.heavy_movies_query(spark, data_dir))
    heavy_hitters = {
        movie_id for movie_id, count in exact_counts.items() if count >= total / 1000
    }
    assert heavy_hitters <= {movie_id for movie_id, _, _ in actual}
    for movie_id, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            total / 2000
            <= exact_counts[movie_id]
            <= estimate
            <= exact_counts[movie_id] + total / 4000
        )


def test_quantile_rank_error_is_within_a_tenth_of_a_percent(spark, data_dir):
    actual = collect_tuples(estimates.popularity_quantiles_query(spark, data_dir))
    assert len(actual) == 10
    for subject, percentile, estimate in actual:
        ranks = connect_duckdb(data_dir).sql(f"""
            SELECT 100 * avg((size < {estimate})::INT), 100 * avg((size <= {estimate})::INT)
            FROM (SELECT count(*) AS size FROM ratings GROUP BY {subject}_id)
        """)
        [(lower_rank, upper_rank)] = ranks.fetchall()
        assert (
            lower_rank < upper_rank
            and lower_rank - 0.1 <= percentile <= upper_rank + 0.1
        )
