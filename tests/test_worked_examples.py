"""Test queries against hand-computed results on small tables."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from reelrank.plans.recall.hot import REPORT_HOUR
from reelrank.queries import find_queries
from reelrank.sources.tables import SCHEMAS
from tests.support import arrow_table, epoch, collect_tuples

QUERIES = find_queries()
JANUARY = epoch("2015-01-31")
MARCH = {day: epoch(f"2015-03-{day:02}") for day in range(1, 32)}

MOVIES = [
    (1, "One", "A"),
    (2, "Two", "A|B"),
    (3, "Three", "B"),
    (4, "Four", "B|B"),
    (5, None, "A"),
    (6, "Unrated", None),
]
RATINGS = [
    # The only date before the weekly window. Genre-weighted rating sums are 5, 4, 3 and 1.
    *[
        (1, 1, 5.0, JANUARY),
        (1, 2, 2.0, JANUARY),
        (2, 3, 3.0, JANUARY),
        (2, 5, 1.0, JANUARY),
    ],
    # The weekly window, with a gap on the 7th. Genre-weighted rating sums are 18, 5, 4 and 3.
    *[
        (2, 2, 4.0, MARCH[1]),
        (3, 2, 5.0, MARCH[2]),
        (2, 1, 4.0, MARCH[3]),
        (3, 1, 1.0, MARCH[4]),
    ],
    *[(3, 3, 4.0, MARCH[5]), (3, 3, None, MARCH[6]), (1, 4, 1.5, MARCH[8])],
    # Rows with null timestamps, and a duplicated rating of an unknown movie.
    *[
        (3, 5, 3.0, None),
        (5, 3, 4.0, None),
        (6, 2, 3.0, None),
        *[(4, 99, 5.0, MARCH[20])] * 2,
    ],
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that collects sorted rows; keyword arguments override input tables."""

    def run_query(query_name: str, **tables: list[tuple]) -> list[tuple]:
        tables = {"ratings": RATINGS, "movies": MOVIES} | tables
        for table_name in SCHEMAS:
            pq.write_table(
                arrow_table(table_name, tables.get(table_name, [])),
                tmp_path / f"{table_name}.parquet",
            )
        result_df = QUERIES[query_name](spark, str(tmp_path))
        return collect_tuples(result_df.orderBy(*result_df.columns))

    return run_query


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def make_file_lines(file_id: int, *lines: str | None) -> list[tuple]:
    return [(file_id, line_number, line) for line_number, line in enumerate(lines, 1)]


def test_duplicate_genre_counts_twice_in_genre_ranking(answer):
    assert answer("weekly_top_by_genre") == [
        ("A", 1, 2, "One", 5.0),
        ("A", 2, 1, "Two", 9.0),
        ("B", 2, 1, "Two", 9.0),
        ("B", 3, 2, "Three", 4.0),
        ("B", 4, 3, "Four", 3.0),
    ]


def test_weekly_rank_movement_covers_all_five_categories(answer):
    assert answer("weekly_rank_movement") == [
        (1, 2, 1, "down"),
        (2, 1, 2, "up"),
        (3, 3, 3, "same"),
        (4, 4, None, "new"),
        (5, None, 4, "dropped"),
    ]


def test_damped_mean_window_skips_dates_with_only_null_ratings(answer):
    prior = 25 * 30.5 / 10
    assert answer("damped_mean_top") == approx_rows(
        (1, 3, 3, 10 / 3, (10 + prior) / 28),
        (2, 1, 3, 11 / 3, (11 + prior) / 28),
        (3, 2, 2, 3.5, (7 + prior) / 27),
        (4, 4, 1, 1.5, (1.5 + prior) / 26),
        (5, 5, 1, 1.0, (1 + prior) / 26),
    )


def test_each_higher_bad_rating_threshold_removes_one_more_candidate(answer):
    retained_counts = {0.5: 4, 1.0: 3, 1.5: 2, 2.0: 1}
    assert answer("quality_threshold_sweep") == [
        (bad_max, pct, count, 4 - count)
        for bad_max, count in retained_counts.items()
        for pct in (1, 2, 5, 10)
    ]


def test_candidate_verdicts_use_full_history_including_null_timestamps(answer):
    assert answer("candidate_verdicts") == approx_rows(
        (1, 2, 5.0, 3, 1, 100 / 3, False),
        (2, 1, 18.0, 4, 0, 0.0, True),
        (3, 3, 4.0, 3, 0, 0.0, True),
        (4, 4, 3.0, 1, 0, 0.0, True),
    )


def test_movie_age_spans_first_rating_to_latest_rating_of_any_known_movie(answer):
    damping = (36 * 24 + 2) ** 1.8
    assert answer("gravity_since_debut") == approx_rows(
        (1, 1, 3, 864.0, 2 / damping),
        (2, 2, 3, 864.0, 2 / damping),
        (3, 3, 2, 864.0, 1 / damping),
        (4, 4, 1, 0.0, 0.0),
        (5, 5, 1, 864.0, 0.0),
    )


def test_candidate_pool_uses_best_rank_per_movie(answer):
    report_hour_ratings = [
        (7, 1, 5.0, REPORT_HOUR),
        (7, 4, 2.0, REPORT_HOUR),
        (7, 6, 3.0, REPORT_HOUR),
    ]
    assert answer("candidate_pool", ratings=RATINGS + report_hour_ratings) == [
        (1, "One", 1, None, 1),
        (2, "Two", 2, 1, None),
        (3, "Three", 5, 3, None),
        (4, "Four", 3, 2, 3),
        (6, "Unrated", 4, None, 2),
    ]


def test_genre_mix_compares_candidate_and_overall_shares(answer):
    assert answer("candidate_genre_mix") == approx_rows(
        ("A", 2, 200 / 6, 900 / 19), ("B", 4, 400 / 6, 1000 / 19)
    )


def test_user_candidates_are_unseen_movies_from_top_genre(answer):
    assert answer("user_genre_candidates") == [
        (5, 2, 1, "B", 9.0),
        (5, 4, 2, "B", 3.0),
        (6, 1, 1, "A", 5.0),
    ]


def test_backtest_counts_distinct_likes_of_candidate_movies(answer):
    extra_likes = [(7, 5, 4.0, MARCH[1]), (7, 5, 5.0, MARCH[2]), (8, 4, 4.5, MARCH[1])]
    assert answer("recall_backtest", ratings=RATINGS + extra_likes) == approx_rows(
        ("quality", 3, 6, 4, 4 / 6, 2 / 4), ("weekly", 4, 6, 5, 5 / 6, 3 / 4)
    )


def test_previous_share_is_null_after_missing_month(answer):
    assert answer(
        "monthly_genre_share", ratings=[*RATINGS, (1, 1, None, epoch("2015-04-01"))]
    ) == [
        (date(2015, 1, 1), "A", 3, 60.0, None),
        (date(2015, 1, 1), "B", 2, 40.0, None),
        (date(2015, 3, 1), "A", 4, 40.0, None),
        (date(2015, 3, 1), "B", 6, 60.0, None),
        (date(2015, 4, 1), "A", 1, 100.0, 40.0),
    ]


def test_histogram_includes_all_ten_rating_levels(answer):
    counts_by_genre = {
        "A": [0, 2, 0, 1, 0, 2, 0, 2, 0, 2],
        "B": [0, 0, 2, 1, 0, 2, 0, 3, 0, 1],
    }
    assert answer("genre_rating_histogram") == approx_rows(
        *[
            (
                genre,
                level / 2,
                count,
                100 * count / 9,
                100 * sum(level_counts[:level]) / 9,
            )
            for genre, level_counts in counts_by_genre.items()
            for level, count in enumerate(level_counts, 1)
        ]
    )


def test_long_tail_ranks_unrated_movie_last(answer):
    rows = [
        (1, 3, 3, 11),
        (2, 1, 4, 4),
        (3, 2, 4, 8),
        (4, 5, 1, 14),
        (5, 4, 2, 13),
        (6, 6, 0, 14),
    ]
    assert answer("popularity_long_tail") == approx_rows(
        *[(*row[:3], 100 * row[3] / 14) for row in rows]
    )


def test_daily_activity_fills_missing_dates(answer):
    daily_rows = answer("daily_activity")
    assert len(daily_rows) == 37 and daily_rows[0] == (
        date(2015, 1, 31),
        "Saturday",
        4,
        2,
        4,
        2.75,
        4,
    )
    assert [row[-1] for row in daily_rows[5:9]] == [4, 4, 0, 0]
    assert daily_rows[-3:] == [
        (date(2015, 3, 6), "Friday", 1, 1, 1, None, 6),
        (date(2015, 3, 7), "Saturday", 0, 0, 0, None, 6),
        (date(2015, 3, 8), "Sunday", 1, 1, 1, 1.5, 6),
    ]


def test_gap_of_exactly_30_minutes_continues_session_across_midnight(answer):
    timestamps = [MARCH[2] + offset for offset in (-900, 900, 900, 2701)]
    ratings = [
        *zip([1] * 4, [1, 2, 2, 99], [1.0, 4.0, 4.0, None], timestamps),
        (2, 1, None, None),
    ]
    assert answer("user_activity", ratings=ratings) == [
        (1, 4, 3, 3.0, 1, timestamps[0], timestamps[-1], 2, 2),
        (2, 1, 1, None, 0, None, None, 0, 0),
    ]


def test_integrity_audit_counts_violations_per_check(answer):
    tags = [(1, 1, "", 5), (1, 1, None, None), (1, 1, None, None), (1, 99, "x", 5)]
    checks = [
        "total",
        "null_value",
        "null_ts",
        "unknown_movie",
        "extra_copies",
        "extra_pair_rows",
    ]
    catalogue_checks = [
        "total",
        "null_title",
        "null_genres",
        "odd_genres",
        "never_rated",
    ]
    assert answer("log_integrity_audit", movie_tags=tags) == sorted(
        [
            *zip(["ratings"] * 6, checks, [16, 1, 3, 2, 1, 2]),
            *zip(["movie_tags"] * 6, checks, [4, 2, 2, 1, 1, 2]),
            *zip(["movies"] * 5, catalogue_checks, [6, 1, 1, 1, 1]),
        ]
    )


def test_loaded_tags_preserve_text(answer):
    valid_lines = ['1,2,"say ""hi"", ok",3', "2,2,null,", '3,2,"",4', "4,2, É\\,5"]
    # Synthetic lines, deliberately malformed for this test.
    malformed_lines = ['5,2,12" vinyl,5', "6,x,tag,5", "7,2,tag,12345678901", "", None]
    lines = make_file_lines(
        1, "userId,movieId,tag,timestamp", *valid_lines, *malformed_lines
    ) + make_file_lines(2, *valid_lines)
    assert answer("loaded_tags", tag_lines=lines) == [
        (1, 2, 'say "hi", ok', 3),
        (2, 2, "null", None),
        (3, 2, None, 4),
        (4, 2, " É\\", 5),
    ]


def test_dump_ranking_uses_valid_lines_and_latest_catalogue(answer):
    # The last three lines are deliberately corrupted for the test.
    ratings = [
        "1,1,4.0,10",
        "1,2,2.50,20",
        "1,3,,30",
        "1,1,7,40",
        "1,1,4.0",
        "1;1;4.0;50",
    ]
    header = "movieId,title,genres"
    actual = answer(
        "weekly_top_from_dump",
        rating_lines=make_file_lines(1, "userId,movieId,rating,timestamp", *ratings),
        movie_lines=make_file_lines(1, header, "1,One,A", "2,Two,A", "3,,A")
        + make_file_lines(2, header, "2,,A|B"),
    )
    assert actual == [(1, 2, 4.0), (2, 1, 5.0), (3, 3, None)]


def test_bad_rating_waves_flag_spike_but_not_consistently_low_rated_movie(answer):
    baseline_ratings = [
        (user_id, 1, 0.5 if user_id < 4 else 4.0, JANUARY) for user_id in range(100)
    ]
    low_ratings = [(user_id, 2, 0.5, MARCH[1 + user_id // 4]) for user_id in range(100)]
    spike_events = [
        (event_id, event_id, 1 + event_id % 2, 1.0, MARCH[31], MARCH[31])
        for event_id in range(12)
    ]
    baseline_rate = (4 + 10 * 0.05) / (100 + 10)
    assert answer(
        "bad_rating_waves",
        ratings=baseline_ratings + low_ratings,
        rating_feed=spike_events * 2,
    ) == approx_rows(
        (
            1,
            date(2015, 3, 31),
            6,
            6,
            6 * baseline_rate,
            math.sqrt(6 * (1 - baseline_rate) / baseline_rate),
        )
    )


def test_candidate_score_sums_similarity_to_each_liked_movie(answer):
    likes = [
        (user_id, movie_id, 4.0, None)
        for user_id in (1, 2, 3)
        for movie_id in (1, 2, 3)
    ]
    likes += [
        (4, 1, 5.0, None),
        (4, 2, 5.0, None),
        (5, 1, 5.0, None),
        (5, 2, 0.5, None),
    ]
    similarity_to_first = 3 / math.sqrt(5 * 3)
    similarity_to_second = 3 / math.sqrt(4 * 3)
    assert answer("user_co_liked_candidates", ratings=likes) == approx_rows(
        (4, 3, 1, similarity_to_first + similarity_to_second, 2),
        (5, 3, 1, similarity_to_first, 1),
    )


def test_association_rule_has_expected_confidence_and_lift(answer):
    users_by_movie = {1: range(0, 25), 2: range(5, 55), 3: range(55, 100)}
    likes = [
        (user_id, movie_id, 4.0, None)
        for movie_id, user_ids in users_by_movie.items()
        for user_id in user_ids
    ]
    assert answer("liked_set_rules", ratings=likes) == approx_rows(
        ("1", 2, 20, 0.8, 1.6)
    )
