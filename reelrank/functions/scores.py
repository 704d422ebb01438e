"""Scoring and threshold expressions for the recall rules."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, zeroifnull

from reelrank.functions.calendar import HOUR
from reelrank.functions.columns import ColumnOrName, column

# Rule defaults: the maximum rating that counts as bad, the maximum percentage of bad ratings,
# the hot score's time-decay exponent, and the minimum rating that counts as a like.
BAD_MAX = 1.0
MAX_BAD_PCT = 5
GRAVITY = 1.8
LIKE_MIN = 4.0


def is_bad(rating: ColumnOrName = "rating", bad_max: float = BAD_MAX) -> Column:
    """Check whether a rating is at most ``bad_max``. Null ratings evaluate to false."""
    return coalesce(column(rating) <= bad_max, lit(False))


def is_like(rating: ColumnOrName = "rating") -> Column:
    """Check whether a rating counts as a like (at least ``LIKE_MIN``)."""
    return column(rating) >= LIKE_MIN


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(column(part) * 100.0, column(total))


def exceeds_pct(part: ColumnOrName, total: ColumnOrName, pct: float) -> Column:
    """Check whether ``part`` exceeds ``pct`` percent of ``total``, using integer arithmetic."""
    threshold = Fraction(str(pct)) / 100
    return column(part) * threshold.denominator > column(total) * threshold.numerator


def passes_quality(
    bad_count: ColumnOrName = "bad_count",
    rating_count: ColumnOrName = "rating_count",
    max_pct: float = MAX_BAD_PCT,
) -> Column:
    """Check that a movie has ratings and that at most ``max_pct`` percent of them are bad."""
    return (column(rating_count) > 0) & ~exceeds_pct(bad_count, rating_count, max_pct)


def span_hours(
    first_ts: ColumnOrName = "first_ts", last_ts: ColumnOrName = "last_ts"
) -> Column:
    """Return the fractional hours between two timestamps in epoch seconds."""
    return (column(last_ts) - column(first_ts)) / HOUR


def gravity_score(
    votes: ColumnOrName, age_hours: ColumnOrName, gravity: float = GRAVITY
) -> Column:
    """Apply time decay to votes: ``(votes - 1) / (age + 2) ** gravity``; negative if votes < 1."""
    return (column(votes) - 1) / F.pow(column(age_hours) + 2, lit(gravity))


def damped_mean(
    total: ColumnOrName, count: ColumnOrName, prior: Column, weight: float
) -> Column:
    """Compute a Bayesian average with ``weight`` pseudo-observations of ``prior``."""
    return (column(total) + weight * prior) / (column(count) + weight)


def damped_bad_share(
    bad_count: ColumnOrName = "bad_count", rating_count: ColumnOrName = "rating_count"
) -> Column:
    """Compute the smoothed share of bad ratings, using the quality threshold as the prior."""
    counts = zeroifnull(bad_count), zeroifnull(rating_count)
    return damped_mean(*counts, lit(MAX_BAD_PCT / 100), weight=10)
