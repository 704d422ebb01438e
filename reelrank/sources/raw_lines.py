"""Line-by-line validation of CSV dumps that may contain malformed records.

A dump is a table of ``file_id, line_no, line_text`` with one record per line. Spark's CSV reader
repairs stray quotes and pads short lines, so lines are matched against the layout's patterns
instead. Each line is classified as a header, accepted as a typed row, or rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_validate_utf8,
    when,
)

from reelrank.operators.joins import join_lookup
from reelrank.operators.ranking import exclusive_running_sum
from reelrank.sources.layouts import Field, Layout
from reelrank.storage.scratch import materialize

HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers match fields of any length without backtracking.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files as a dump. ``file_id`` is the last number in the file name.

    Large files are read in splits. A line's number is its position in its split plus the line count
    of the file's preceding splits. Lines that are not valid UTF-8 become null.
    """
    lines = materialize(
        spark.read.text(str(input_dir)).select(
            col("_metadata.file_name").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            try_validate_utf8("value").alias("line_text"),
        )
    )
    splits = materialize(
        lines.groupBy("file", "split")
        .agg(F.min("position").alias("first"), count("*").alias("length"))
        .select(
            "file",
            "split",
            regexp_extract("file", r"([0-9]+)[^0-9]*\z", 1)
            .try_cast("long")
            .alias("file_id"),
            (
                exclusive_running_sum("length", "split", ["file"]) + 1 - col("first")
            ).alias("shift"),
        )
    )
    file_count, id_count = splits.agg(
        count_distinct("file"), count_distinct("file_id")
    ).first()
    if file_count != id_count:
        raise ValueError(
            f"every file in {input_dir} needs a number of its own in its name"
        )
    return join_lookup(lines, splits, ["file", "split"]).select(
        "file_id", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def validate_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``outcome``, a ``reason`` for rejected lines and typed fields for accepted lines.

    The reason is the first failed check, in this order: ``header`` (the file lacks the expected
    header), ``empty``, ``shape``, then the field-level checks from left to right.
    """
    text = col("line_text")
    is_header = (col("line_no") == 1) & (text == layout.header)
    header_flags = materialize(
        lines.filter(is_header).select("file_id", lit(True).alias("headed"))
    )
    outcome = (
        when(is_header, HEADER)
        .when(
            col("headed") & text.rlike(_line_pattern(layout, layout.fields)), ACCEPTED
        )
        .otherwise(REJECTED)
    )
    classified = join_lookup(lines, header_flags, "file_id", "left").withColumn(
        "outcome", outcome
    )
    is_accepted, is_rejected = (col("outcome") == name for name in (ACCEPTED, REJECTED))
    return classified.select(
        *lines.columns,
        "outcome",
        when(is_rejected, _rejection_reason(text, layout)).alias("reason"),
        *[
            when(is_accepted, _parse_field(text, position, field)).alias(field.name)
            for position, field in enumerate(layout.fields)
        ],
    )


def _line_pattern(layout: Layout, fields_to_validate: Sequence[Field]) -> str:
    """Build a regex that checks a full line's structure and the values of ``fields_to_validate``."""
    field_patterns = [
        (
            f'(?:{field.pattern}|"{field.pattern}")'
            if field.pattern and field in fields_to_validate
            else _CSV_FIELD_PATTERN
        )
        for field in layout.fields
    ]
    return r"\A" + ",".join(field_patterns) + r"\z"


def _rejection_reason(text: Column, layout: Layout) -> Column:
    reason = (
        when(col("headed").isNull(), "header")
        .when(text.isNull() | (text == ""), "empty")
        .when(~text.rlike(_line_pattern(layout, [])), "shape")
    )
    for field in layout.fields:
        if field.pattern:
            reason = reason.when(
                ~text.rlike(_line_pattern(layout, [field])), field.reason
            )
    return reason


def _parse_field(text: Column, position: int, field: Field) -> Column:
    """Parse one field of an accepted line into its type. Empty fields become null."""
    prefix_pattern = rf"\A(?:{_CSV_FIELD_PATTERN},){{{position}}}"
    if field.pattern:
        return regexp_extract(text, prefix_pattern + r'"?+([^",]*+)', 1).try_cast(
            field.type
        )
    raw = regexp_extract(text, f"{prefix_pattern}({_CSV_FIELD_PATTERN})", 1)
    unquoted = regexp_replace(raw, r'\A"|"\z', "")
    return nullif(replace(unquoted, lit('""'), lit('"')), lit(""))
