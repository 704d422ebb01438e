"""Tunable parameters for the three recall rules."""

from __future__ import annotations

from dataclasses import dataclass, field

from reelrank.functions.scores import BAD_MAX, GRAVITY, MAX_BAD_PCT
from reelrank.operators.periods import WEEK_DAYS
from reelrank.plans.recall.hot import HOT_SIZE
from reelrank.plans.recall.weekly import WEEKLY_SIZE


def _setting_field(default: float, description: str) -> float:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class RuleSettings:
    """Configuration for the weekly, quality and hot rules."""

    weekly_size: int = _setting_field(WEEKLY_SIZE, "the length of the weekly list")
    days: int = _setting_field(WEEK_DAYS, "the number of dates in the week")
    bad_max: float = _setting_field(
        float(BAD_MAX), "the most stars that count as a bad rating"
    )
    max_pct: float = _setting_field(
        float(MAX_BAD_PCT), "the percentage of bad ratings that still passes"
    )
    hot_size: int = _setting_field(HOT_SIZE, "the length of the hot list")
    gravity: float = _setting_field(
        GRAVITY, "the power by which age damps the hot score"
    )
