"""Time filters for log rows. Each uses a range on ``ts`` for Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr
from pyspark.sql.types import StructType

from reelrank.functions.calendar import DAY, HOUR, UTC, day_start, event_date
from reelrank.operators.joins import filter_known_movies
from reelrank.sources.file_facts import read_footer_min_max

WEEK_DAYS = 7
# The lookback starts at this multiple of the requested day count and grows by it on each iteration.
_LOOKBACK_GROWTH_FACTOR = 4


def filter_period(
    df: DataFrame, start_ts: int, duration_seconds: int = HOUR
) -> DataFrame:
    """Return the rows with ``ts`` in ``[start_ts, start_ts + duration_seconds)``."""
    return df.filter(
        (col("ts") >= start_ts) & (col("ts") < start_ts + duration_seconds)
    )


def filter_date_range(
    df: DataFrame, start_date: date, end_date: date, zone: str = UTC
) -> DataFrame:
    """Return the rows dated from ``start_date`` to ``end_date``, inclusive."""
    start_ts = day_start(start_date, zone)
    return filter_period(
        df, start_ts, day_start(end_date + timedelta(days=1), zone) - start_ts
    )


def filter_days(df: DataFrame, days: Sequence[date], zone: str = UTC) -> DataFrame:
    """Return the rows dated on any of ``days``, which need not be consecutive."""
    if not days:
        return df.limit(0)
    in_range = filter_date_range(df, min(days), max(days), zone)
    return in_range.filter(
        event_date("ts", zone).isin([expr(f"DATE '{day}'") for day in days])
    )


def filter_before(df: DataFrame, days: Sequence[date], zone: str = UTC) -> DataFrame:
    """Return the historical rows dated before the earliest of ``days``."""
    return df.filter(col("ts") < day_start(min(days), zone)) if days else df.limit(0)


def distinct_days(df: DataFrame, zone: str = UTC) -> list[date]:
    """Collect the distinct dates, latest first. The result size is bounded by the date range."""
    days = df.filter(col("ts").isNotNull()).select(event_date("ts", zone)).distinct()
    return sorted(days.toArrow()[0].to_pylist(), reverse=True)


def latest_days(
    df: DataFrame,
    movies: DataFrame | None = None,
    num_days: int = WEEK_DAYS,
    zone: str = UTC,
) -> list[date]:
    """Return the latest ``num_days`` dates that have rows, latest first, skipping any gaps.

    If ``movies`` is given, only rows for those movies count. The search starts at the log's maximum
    timestamp, read from file statistics, and widens the lookback window until it has enough dates.
    If the log is stored in time order, older rows are not scanned.
    """
    min_ts, start_ts = (
        read_footer_min_max(df, "ts") or df.agg(F.min("ts"), F.max("ts")).first()
    )
    days: list[date] = []
    lookback_days = num_days
    while start_ts is not None and len(days) < num_days:
        lookback_days *= _LOOKBACK_GROWTH_FACTOR
        start_ts = (
            start_ts - lookback_days * DAY
            if start_ts - lookback_days * DAY > min_ts
            else None
        )
        recent = df if start_ts is None else df.filter(col("ts") >= start_ts)
        days = distinct_days(
            recent if movies is None else filter_known_movies(recent, movies), zone
        )
    return days[:num_days]


def explode_rolling_weeks(
    daily: DataFrame, days: Iterable[date], window_size: int = WEEK_DAYS
) -> DataFrame:
    """Repeat each ``rating_date`` row for every rolling window that contains it, adding ``as_of``.

    A window consists of one of ``days`` (its ``as_of`` date) and the ``window_size - 1`` preceding
    dates in ``days``.
    """
    sorted_days = sorted(days)
    window_ends = [
        sorted_days[index : index + window_size] for index in range(len(sorted_days))
    ]
    windows = daily.sparkSession.createDataFrame(
        pa.table({"rating_date": sorted_days, "as_of": window_ends}),
        StructType.fromDDL("rating_date DATE, as_of ARRAY<DATE>"),
    )
    return daily.join(broadcast(windows), "rating_date").withColumn(
        "as_of", explode("as_of")
    )
