"""Detect benchmark contamination with a prefix-filtered set similarity join on DataFrames.

Each benchmark item is split into sliding windows of words, and each window is represented as a set
of positional word shingles. If a document must contain ``needed`` of a window's ``m`` shingles, it
must contain at least one of any ``m - needed + 1`` of them. That prefix uses the shingles that are
rarest in the corpus, so common phrases shared by many items and documents do not inflate the join.

The corpus is tokenized once. Only positions whose shingle appears in the benchmark are kept, along
with the surrounding words needed for verification.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    translate,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    skew_join_aggregate,
    pack_rows,
    materialize_step,
    unpack_rows,
    text_or_empty,
)

# ASCII alphanumerics and all non-ASCII characters. Java uses a lookup table for listed characters.
_WORD_PATTERN = rf"[{string.ascii_letters}{string.digits}\x{{80}}-\x{{10FFFF}}]+"
# Broadcast up to this many shingle hashes (16 MB). Larger sets use a shuffle join.
MAX_BROADCAST_SHINGLES = 2_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a benchmark window against a document.

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. It matches a
    document span of the same length that contains at least a ``containment`` fraction of its
    shingles at the same offsets. The default of 1 requires an exact word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "need at least one word, and a containment above 0 and at most 1"
            )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, hit_words`` for every row of ``documents``.

    ``benchmark`` has ``item_id, text``. Words are runs of letters and digits, with A-Z lower-cased.
    ``hit_words`` holds the zero-based positions of the ``n_hit`` words inside matching windows, and
    ``item_ids`` holds the sorted, distinct item ids of those windows.

    A null or empty text has no words and matches nothing. An item with a null id contributes hits
    but is omitted from ``item_ids``. Duplicate items count once; duplicate documents each keep
    their row.
    """
    occurrences = find_window_occurrences(documents, benchmark, rule)
    word_positions = sequence("start", col("start") + col("length") - 1)
    hits = occurrences.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(array_distinct(flatten(collect_set(word_positions)))).alias(
            "hit_words"
        ),
    )
    word_counts = documents.select(
        *document_key(),
        col("doc_id").alias("given_id"),
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return skew_join_aggregate(word_counts, hits, DOCUMENT_KEY_COLUMNS, "left").select(
        col("given_id").alias("doc_id"),
        "n_words",
        zeroifnull(array_size("hit_words")).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("hit_words", array()).alias("hit_words"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``documents`` that match no benchmark window, preserving all columns."""
    contaminated_keys = (
        find_window_occurrences(documents, benchmark, rule)
        .select(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    return unpack_rows(
        pack_rows(documents).join(
            materialize_step(contaminated_keys), DOCUMENT_KEY_COLUMNS, "left_anti"
        )
    )


def find_window_occurrences(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the document key, ``item_id``, ``start`` position and ``length`` of each match."""
    item_windows = materialize_step(_build_item_windows(benchmark, rule))
    window_shingles = materialize_step(
        _build_window_shingles(item_windows.select("window").distinct(), rule)
    )
    shingle_matches = materialize_step(
        _find_shingle_matches(documents, window_shingles, rule)
    )

    frequencies = shingle_matches.groupBy("shingle").agg(count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    prefixes = (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter(col("rank") <= col("shingles") - col("needed") + 1)
    )

    # The shingle offset determines the window start. The whole window must fit in the document.
    candidates = (
        shingle_matches.join(prefixes, "shingle")
        .withColumns(
            {"start": col("position") - col("offset"), "length": size("window")}
        )
        .filter((col("start") >= 0) & (col("start") + col("length") <= col("n_words")))
    )

    def shingle_matches_at(index: Column) -> Column:
        document_shingle = F.slice(
            "context", col("start") - col("context_start") + index, "width"
        )
        return document_shingle == F.slice("window", index, "width")

    match_count = size(F.filter(sequence(lit(1), "shingles"), shingle_matches_at))
    verified = candidates.filter(match_count >= col("needed"))
    occurrences = verified.select(
        *DOCUMENT_KEY_COLUMNS, "window", "start", "length"
    ).distinct()
    return occurrences.join(item_windows, "window").select(
        *DOCUMENT_KEY_COLUMNS, "item_id", "start", "length"
    )


def _tokenize_words() -> Column:
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)


def _build_item_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    items = benchmark.select("item_id", _tokenize_words().alias("words")).filter(
        size("words") > 0
    )
    last_start = greatest(size("words") - rule.window_words + 1, lit(1))
    starts = items.withColumn("start", explode(sequence(lit(1), last_start)))
    window = F.slice("words", col("start"), rule.window_words)
    return starts.select("item_id", window.alias("window")).distinct()


def _build_window_shingles(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode windows into shingles by ``offset``. A window shorter than a shingle yields one."""
    return (
        windows.withColumn("width", least(size("window"), lit(rule.shingle_words)))
        .withColumn("shingles", size("window") - col("width") + 1)
        .withColumn("needed", ceil(F.round(col("shingles") * rule.containment, 9)))
        .withColumn("offset", explode(sequence(lit(0), col("shingles") - 1)))
        .withColumn("shingle", xxhash64(F.slice("window", col("offset") + 1, "width")))
    )


def _find_shingle_matches(
    documents: DataFrame, window_shingles: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return every document position at which a benchmark shingle starts."""
    num_shingles, widths = window_shingles.agg(
        count_distinct("shingle"), collect_set("width")
    ).first()
    benchmark_shingles = window_shingles.select("shingle").distinct()
    if num_shingles <= MAX_BROADCAST_SHINGLES:
        benchmark_shingles = broadcast(benchmark_shingles)
    # The outer explode stops the optimiser from adding a filter that tokenizes each text again.
    positions = documents.select(
        *document_key(), _tokenize_words().alias("words")
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "words",
        posexplode_outer("words").alias("position", "word"),
    )
    context_margin = max(rule.window_words - rule.shingle_words, 0)
    context_start = greatest(col("position") - context_margin, lit(0))
    document_shingles = positions.withColumn(
        "width", explode(lit(sorted(widths) or [1]))
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "position",
        size("words").alias("n_words"),
        xxhash64(F.slice("words", col("position") + 1, "width")).alias("shingle"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, context_margin + rule.window_words).alias(
            "context"
        ),
    )
    return document_shingles.join(benchmark_shingles, "shingle")
