"""Single-pass detection of a column's most frequent values, using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

from reelrank.functions.columns import ColumnOrName, column

MAX_HOT_VALUES = 1000
_HOT_SAMPLE_FRACTION = 0.02
# Per-task sketches are first merged into this many groups, so that no task receives all of them.
_MERGE_GROUPS = 512
# The count error of a frequent-items sketch that tracks k values is below this times (rows / k).
_SKETCH_ERROR = 3.5


def frequent_values(
    df: DataFrame, value_col: ColumnOrName, min_share: float, max_error: float
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of the rows.

    Returns ``value, count_estimate, total_rows``. Counts are never underestimated, and are
    overestimated by at most ``max_error`` of the total. There are therefore no false negatives, and
    no value with a share below ``min_share - max_error`` is reported.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR / max_error)
    sketches = (
        df.select(column(value_col).alias("value"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("row_count"),
        )
    )
    # The constant key keeps empty partitions from emitting an empty sketch, which Spark rejects.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("row_count").alias("total_rows"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")),
            "total_rows",
        )
        .toDF("value", "count_estimate", "total_rows")
        .filter(col("count_estimate") / col("total_rows") >= min_share)
    )


def hot_values(df: DataFrame, value_col: ColumnOrName, one_in: int) -> list:
    """Return the values that occur in at least ``1 / one_in`` of the rows, most frequent first.

    Frequencies are estimated from a sample, which is accurate enough for partitioning decisions.
    """
    min_share = 1 / min(one_in, MAX_HOT_VALUES)
    sample = df.select(column(value_col).alias("value")).sample(
        _HOT_SAMPLE_FRACTION, seed=0
    )
    estimates = frequent_values(sample, "value", min_share, max_error=min_share / 4)
    sorted_rows = sorted(
        estimates.dropna().collect(), key=lambda row: -row.count_estimate
    )
    return [row.value for row in sorted_rows]
