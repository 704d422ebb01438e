"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

_SYLLABLES = "ka lo mi nu pe ra so ti vé zu bor dan gel ñis".split()
# Intermediate and output column names used by the operators, plus two edge-case names.
CONFLICTING_COLUMNS = (
    "row text_hash block node root number size offset range lane draw slot start value length"
    " passages removed removed_lines lines words score Position label ts pattern trains a.b"
).split()


def random_words(rng: Random, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental 5-gram matches."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: Random, count: int) -> str:
    """Generate a single line of ``count`` random words."""
    return " ".join(random_words(rng, count))


def words_in(text: str | None) -> list[bytes]:
    """Tokenize ``text`` into runs of ASCII alphanumeric and non-ASCII bytes, lowercasing A-Z."""
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def make_shingles(words: list, width: int = 5) -> list[tuple]:
    """Return all shingles (n-grams) of ``width`` consecutive words, in order."""
    return list(zip(*[words[start:] for start in range(width)], strict=False))


def texts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with columns ``doc_id, text``."""
    return table(spark, "doc_id BIGINT, text STRING", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns that could collide with an operator's columns, each set to its own name."""
    return rows.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_passed_through(result: DataFrame, *replaced: str) -> None:
    """Assert that the conflicting columns are unchanged, except for those in ``replaced``."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]
    assert rows and all(
        row[name] == name for row in rows for name in passthrough_columns
    )
