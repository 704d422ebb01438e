"""Date and time expressions over epoch seconds.

Expressions take an explicit time zone and avoid Spark's date formatter, so results do not depend
on the session time zone or the JVM locale.
"""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
    year,
)

from reelrank.functions.columns import ColumnOrName, column

UTC = "UTC"
HOUR = 3600
DAY = 24 * HOUR
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def floor_to_period(ts: ColumnOrName, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds``."""
    return column(ts) - pmod(column(ts), lit(seconds))


def to_local_seconds(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Shift epoch seconds by the UTC offset of ``zone`` at ``ts``."""
    if zone == UTC:
        return column(ts)
    return unix_seconds(from_utc_timestamp(timestamp_seconds(ts), zone))


def local_time(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Return the wall-clock time in ``zone`` as a ``TIMESTAMP_NTZ``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + to_local_seconds(ts, zone).cast("interval second")


def event_date(ts: ColumnOrName, zone: str = UTC) -> Column:
    """Convert epoch seconds to a calendar date in ``zone``."""
    return date_from_unix_date(floor(to_local_seconds(ts, zone) / DAY).cast("int"))


def day_key(day: ColumnOrName) -> Column:
    """Format a date as a ``yyyyMMdd`` key, such as ``20050402``."""
    return (year(day) * 10000 + month(day) * 100 + dayofmonth(day)).cast("string")


def weekday_name(day: ColumnOrName) -> Column:
    """Return a date's full English weekday name, such as ``Saturday``."""
    return get(lit(list(WEEKDAY_NAMES)), weekday(day))


def day_start(day: date, zone: str = UTC) -> int:
    """Return the start of ``day`` in ``zone`` as epoch seconds, for predicate pushdown."""
    return int(datetime.combine(day, time.min, ZoneInfo(zone)).timestamp())
