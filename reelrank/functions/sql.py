"""SQL UDF versions of the weekday and gravity expressions, for analysts who work in SQL.

The function bodies are pure SQL, so Spark inlines them into the query and needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.calendar import DAY, WEEKDAY_NAMES
from reelrank.functions.scores import GRAVITY

_WEEKDAY_NAME = f"""
CREATE OR REPLACE TEMPORARY FUNCTION weekday_name(ts BIGINT)
RETURNS STRING
COMMENT 'The English name of the UTC weekday of an epoch second'
RETURN get(array{WEEKDAY_NAMES}, weekday(date_from_unix_date(int(floor(ts / {DAY})))))
"""

_GRAVITY_SCORE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION
    gravity_score(votes DOUBLE, age_hours DOUBLE, gravity DOUBLE DEFAULT {GRAVITY})
RETURNS DOUBLE
COMMENT 'Votes damped by a power of their age'
RETURN (votes - 1) / power(age_hours + 2, gravity)
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``weekday_name(ts)`` and ``gravity_score(votes, age_hours[, gravity])``."""
    spark.sql(_WEEKDAY_NAME)
    spark.sql(_GRAVITY_SCORE)


def sql_over_views(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the SQL functions and temp views, then run ``query`` with ``:name`` parameters."""
    register_sql_functions(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
