"""Test the calendar, genre and score expressions."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from reelrank.functions.calendar import (
    day_key,
    day_start,
    event_date,
    local_time,
    weekday_name,
)
from reelrank.functions.genres import genre_count, split_genres
from reelrank.functions.scores import gravity_score, is_bad, passes_quality, percent
from reelrank.functions.sql import sql_over_views
from tests.support import table, collect_tuples

# Edge cases: the epoch, the 9-to-10-digit boundary, both New York DST transitions, Shanghai's
# historical DST, the date skipped in the test session's time zone, and the largest 10-digit value.
TIMESTAMPS = [
    -1,
    0,
    999999999,
    1000000000,
    1425797999,
    1425798000,
    1414908000,
    584000000,
    1325246400,
]
TIMESTAMPS += [9999999999]


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Shanghai", "America/New_York", "Asia/Kathmandu"]
)
def test_calendar_functions_match_zoneinfo(spark, zone):
    date_col = event_date("ts", zone)
    result = table(spark, "ts BIGINT", [(ts,) for ts in TIMESTAMPS]).select(
        local_time("ts", zone).cast("string"),
        date_col,
        day_key(date_col),
        weekday_name(date_col),
    )
    local_datetimes = [datetime.fromtimestamp(ts, ZoneInfo(zone)) for ts in TIMESTAMPS]
    assert [tuple(row) for row in result.collect()] == [
        (f"{dt:%Y-%m-%d %H:%M:%S}", dt.date(), f"{dt:%Y%m%d}", f"{dt:%A}")
        for dt in local_datetimes
    ]


def test_date_and_weekday_use_same_time_zone(spark):
    date_cols = [event_date("ts", zone) for zone in ("UTC", "Asia/Shanghai")]
    result = table(spark, "ts BIGINT", [(1112486027,), (None,)]).select(
        *[func(date_col) for date_col in date_cols for func in (day_key, weekday_name)]
    )
    assert result.collect() == [
        ("20050402", "Saturday", "20050403", "Sunday"),
        (None,) * 4,
    ]


def test_dst_start_day_is_23_hours_long():
    start, end = (day_start(date(2015, 3, day), "America/New_York") for day in (8, 9))
    assert end - start == 23 * 3600


def test_split_genres_preserves_raw_values(spark):
    df = table(spark, "genres STRING", [("A| a|A|",), ("",), (None,)])
    actual = df.select(split_genres(), genre_count()).collect()
    assert actual == [(["A", " a", "A", ""], 4), ([""], 1), (None, None)]


def test_gravity_score_for_single_ratings(spark):
    df = table(
        spark, "votes DOUBLE, age DOUBLE", [(5.0, 0), (4.5, 0), (4.0, 0), (0.5, 0)]
    )
    scores = [row[0] for row in df.select(gravity_score("votes", "age")).collect()]
    assert scores[:3] == [1.148698354997035, 1.0051110606224056, 0.8615237662477763]
    assert scores[3] < 0


@pytest.mark.parametrize(
    ("bad", "count", "max_pct", "passes"),
    [(1, 20, 5, True), (1, 19, 5, False), (0, 0, 5, False), (29, 10000, 0.29, True)],
)
def test_quality_threshold_is_exact(spark, bad, count, max_pct, passes):
    counts = table(spark, "bad_count BIGINT, rating_count BIGINT", [(bad, count)])
    assert counts.select(passes_quality(max_pct=max_pct)).first()[0] is passes


def test_is_bad_and_percent_handle_nulls_and_zeros(spark):
    df = table(spark, "rating DOUBLE, whole INT", [(1.0, 4), (1.5, 0), (None, 1)])
    actual = df.select(is_bad(), percent("rating", "whole")).collect()
    assert actual == [(True, 25.0), (False, None), (False, None)]


def test_sql_functions_match_column_expressions(spark):
    df = table(
        spark,
        "ts BIGINT, votes DOUBLE, age DOUBLE",
        [(ts, 5.0, 0.5) for ts in TIMESTAMPS],
    )
    sql = """
        SELECT weekday_name(ts) AS weekday, gravity_score(votes, age) AS usual,
               gravity_score(votes, age, :gravity) AS steep
        FROM given
    """
    expected = df.select(
        weekday_name(event_date("ts")),
        gravity_score("votes", "age"),
        gravity_score("votes", "age", 2.4),
    )
    result = sql_over_views(spark, {"given": df}, sql, {"gravity": 2.4})
    assert collect_tuples(result) == expected.collect()
