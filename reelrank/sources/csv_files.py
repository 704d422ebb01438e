"""Strict reading and writing of well-formed CSV files. Use ``raw_lines`` for malformed input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnan, lit, raise_error, when

from reelrank.sources.layouts import Field, Layout

# Quotes are escaped by doubling rather than with a backslash, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, input_dir: str, layout: Layout, multi_line: bool = False
) -> DataFrame:
    """Read the layout's CSV file or directory from ``input_dir``. Empty fields become null.

    A mismatched header or malformed number fails the job. Spark parses only the columns that a
    plan uses, so write out all columns if every field must be validated.

    By default each record is one line, so large files are splittable. ``multi_line`` allows line
    breaks inside quoted text, but each file with string fields is then read by a single task.
    """
    path = f"{input_dir}/{layout.file_name}"
    has_string_fields = any(field.type == "STRING" for field in layout.fields)
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=", ".join(f"`{field.heading}` {field.type}" for field in layout.fields),
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=has_string_fields and multi_line,
    )
    return df.select(
        *[_require_finite(field).alias(field.name) for field in layout.fields]
    )


def write_csv(
    df: DataFrame, output_dir: str, layout: Layout, compression: str = "none"
) -> None:
    """Write a table to ``output_dir`` in :func:`read_csv` format. Fails if the table exists."""
    renamed = df.select(
        *[col(field.name).alias(field.heading) for field in layout.fields]
    )
    renamed.write.options(**_CSV_OPTIONS).csv(
        f"{output_dir}/{layout.file_name}", compression=compression
    )


def _require_finite(field: Field) -> Column:
    """Return the field's column, failing on NaN or Inf: Spark parses both, but they corrupt sums."""
    value = col(field.heading)
    if field.type != "DOUBLE":
        return value
    message = concat(
        lit(f"{field.heading} is not a finite number: "), value.cast("string")
    )
    is_non_finite = isnan(value) | (F.abs(value) == float("inf"))
    return when(is_non_finite, raise_error(message)).otherwise(value)
