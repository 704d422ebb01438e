"""Match web captures against the URL blocklists and allowlists in effect at fetch time.

A list entry specifies a host, which also matches its subdomains, and an optional path prefix. Its
change history is converted to validity intervals. Each capture's URL is expanded into the few
patterns that could match it, and an as-of join selects each pattern's interval containing the
fetch time.

Patterns with long histories are partitioned into time slices, so neither sorting their changes nor
joining them to captures requires the full history in a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lead,
    least,
    lit,
    lower,
    md5,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from reelrank.llm.frames import skew_join_aggregate, materialize_step, unpack_rows

ACTIONS = ("remove", "allow", "block")
CHANGES_PER_SLICE = 64
# An optional scheme and user, then the host, an optional port and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
)
_ENTRY_KEYS = ["pattern", "list_name"]


def apply_url_lists(
    captures: DataFrame, changes: DataFrame, changes_per_slice: int = CHANGES_PER_SLICE
) -> DataFrame:
    """Add a ``blocked`` flag and the list entry that determined it to every capture.

    ``captures`` has ``url, fetched_ts``; see :func:`build_validity_intervals` for ``changes``.
    Among the entries active at fetch time, the longest host takes precedence, then the longest
    path, with ties resolved to ``block``. That entry is returned as ``pattern, list_name, action,
    valid_from, valid_to``. Host matching ignores case and ports; paths match on whole segments.

    A capture with no matching entry, a null or unparseable URL, or a null timestamp is not blocked
    and has null entry columns. Duplicate captures are preserved, and other columns pass through.
    """
    changes, slice_metadata = _assign_time_slices(changes, changes_per_slice)
    max_labels, max_segments = slice_metadata.agg(
        F.max("labels"), F.max("segments")
    ).first()
    keyed_captures = captures.select(
        struct("*").alias("row"),
        unhex(md5("url")).alias("url_key"),
        col("fetched_ts").cast("long").alias("ts"),
    )
    url = col("row.url")
    parsed_captures = keyed_captures.select(
        "url_key",
        "ts",
        _host_labels(url).alias("host"),
        _path_segments(url).alias("path"),
    )
    candidate_pattern = explode(_candidate_patterns(max_labels or 1, max_segments or 0))
    pattern_matches = (
        parsed_captures.dropna()
        .select("url_key", "ts", candidate_pattern.alias("pattern"))
        .join(slice_metadata, "pattern")
        .withColumn("slice", _time_slice_index(col("ts")))
    )
    last_slice = coalesce(_time_slice_index(col("valid_to") - 1), col("slices") - 1)
    intervals = _build_intervals_from_slices(changes).select(
        *_ENTRY_KEYS,
        "action",
        "valid_from",
        "valid_to",
        explode(sequence("slice", last_slice)).alias("slice"),
    )
    active_matches = pattern_matches.join(intervals, ["pattern", "slice"]).filter(
        (col("valid_from") <= col("ts"))
        & (col("valid_to").isNull() | (col("ts") < col("valid_to")))
    )
    entry_cols = ["action", "list_name", "pattern", "valid_from", "valid_to"]
    best_matches = active_matches.groupBy("url_key", "ts").agg(
        F.max(struct("labels", "segments", *entry_cols)).alias("entry")
    )
    return unpack_rows(
        skew_join_aggregate(keyed_captures, best_matches, ["url_key", "ts"], "left"),
        blocked=col("entry.action").eqNullSafe("block"),
        **{name: col("entry")[name] for name in entry_cols},
    )


def build_validity_intervals(
    changes: DataFrame, changes_per_slice: int = CHANGES_PER_SLICE
) -> DataFrame:
    """Return validity intervals as ``pattern, list_name, action, valid_from, valid_to``.

    ``changes`` has ``list_name, pattern, action, effective_ts``, with times in epoch seconds or as
    timestamps. A ``block`` or ``allow`` is valid from its effective time (inclusive) to the next
    change for the same pattern and list (exclusive); ``remove`` only closes the current interval.
    A null ``valid_to`` marks an open-ended interval.

    For changes with the same timestamp, precedence is ``block``, then ``allow``, then ``remove``.
    Changes without a host, a timestamp or a known action are ignored, and a null list name is
    treated as empty.
    """
    intervals = _build_intervals_from_slices(
        _assign_time_slices(changes, changes_per_slice)[0]
    )
    return intervals.select(*_ENTRY_KEYS, "action", "valid_from", "valid_to")


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(host: Column, path: Column) -> Column:
    return concat_ws("/", array_join(host, "."), path)


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Combine every host suffix with every path prefix, up to the maximum depths in the lists."""
    label_counts = sequence(
        lit(1), greatest(least(size("host"), lit(max_labels)), lit(1))
    )
    path_depths = sequence(lit(0), least(size("path"), lit(max_segments)))

    def build_suffix_patterns(num_labels: Column) -> Column:
        suffix = F.slice("host", -num_labels, num_labels)
        return transform(
            path_depths, lambda depth: _build_pattern(suffix, F.slice("path", 1, depth))
        )

    return flatten(transform(label_counts, build_suffix_patterns))


def _assign_time_slices(
    changes: DataFrame, changes_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid changes with their time slices, and one slice metadata row per pattern."""
    host = _host_labels(col("pattern"))
    path = _path_segments(col("pattern"))
    parsed = changes.select(
        _build_pattern(host, path).alias("pattern"),
        size(host).alias("labels"),
        size(path).alias("segments"),
        coalesce("list_name", lit("")).alias("list_name"),
        col("effective_ts").cast("long").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).cast("int").alias("strength"),
    ).filter(
        (col("labels") > 0) & (col("strength") > 0) & col("valid_from").isNotNull()
    )
    deduplicated = parsed.groupBy(*_ENTRY_KEYS, "labels", "segments", "valid_from").agg(
        element_at(lit(list(ACTIONS)), F.max("strength")).alias("action")
    )
    deduplicated = materialize_step(deduplicated)
    slice_metadata = deduplicated.groupBy("pattern", "labels", "segments").agg(
        F.min("valid_from").alias("first_ts"),
        F.max("valid_from").alias("last_ts"),
        ceil(count("*") / changes_per_slice).alias("slices"),
    )
    slice_metadata = materialize_step(slice_metadata)
    sliced_changes = deduplicated.drop("labels", "segments").join(
        slice_metadata, "pattern"
    )
    return (
        sliced_changes.withColumn("slice", _time_slice_index(col("valid_from"))),
        slice_metadata,
    )


def _time_slice_index(ts: Column) -> Column:
    """Bucket ``ts`` into equal-width time slices between a pattern's first and last change.

    Timestamps outside that range are clamped to the first or last slice.
    """
    start = col("first_ts").cast("double")
    slice_index = floor((ts - start) / (col("last_ts") - start + 1) * col("slices"))
    return when(ts.isNotNull(), greatest(least(slice_index, col("slices") - 1), lit(0)))


def _build_intervals_from_slices(sliced_changes: DataFrame) -> DataFrame:
    """Close each interval at the next change in its slice, or else the first in a later slice."""
    slice_starts = sliced_changes.groupBy(*_ENTRY_KEYS, "slice").agg(
        F.min("valid_from").alias("opening")
    )
    next_start = lead("opening").over(Window.partitionBy(*_ENTRY_KEYS).orderBy("slice"))
    next_slice_starts = slice_starts.select(
        *_ENTRY_KEYS, "slice", next_start.alias("next_opening")
    )
    next_change_in_slice = lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEYS, "slice").orderBy("valid_from")
    )
    return (
        sliced_changes.join(next_slice_starts, [*_ENTRY_KEYS, "slice"])
        .withColumn("valid_to", coalesce(next_change_in_slice, "next_opening"))
        .filter(col("action") != "remove")
    )
