"""Finding credentials in text, with a random forest that removes the false positives.

A loose pattern proposes every long token and every assigned value. Most are harmless: long words,
identifiers, checksums, placeholders. A forest, trained on findings that someone has labelled, tells
them apart by their length, their changes between kinds of characters, how much of them is made of
dictionary words, their path and the words beside them. The scan is all built-in SQL functions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    right,
    split,
    when,
    xxhash64,
)

from reelrank.llm.forest import Forest, train_forest
from reelrank.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    given_id,
    materialize_step,
)

MAX_FINDINGS = 20_000
DICTIONARY_WORDS = 2_000
CONTEXT_CHARS = 32
_WORD_LENGTHS = range(3, 9)


def _char_class(characters: Iterable[str]) -> str:
    """A class that lists its characters, which Java tests by a table and not range by range."""
    return "[" + "".join(c if c.isalnum() else f"\\{c}" for c in characters) + "]"


_ALPHANUMERIC = string.ascii_letters + string.digits
_TOKEN_CHAR_CLASS = _char_class(_ALPHANUMERIC + "_+/-")
_VALUE_CHAR_CLASS = _char_class(_ALPHANUMERIC + "!#$%&()*+-./:<=>?@[]^_{|}~")
# A value of 8 or more characters after = or :, or any token of 16 or more.
_CANDIDATE_PATTERN = rf"""(?<!{_TOKEN_CHAR_CLASS})(?:(?<=[=:] ?["']?){_VALUE_CHAR_CLASS}{{8,}}+|{_TOKEN_CHAR_CLASS}{{16,}}+={{0,2}})"""

# Words beside a value that announce a credential, or something that only looks like one.
_SECRET_KEYWORD_PATTERN = "secret|token|passw|pwd|key|auth|bearer|credential"
_BENIGN_KEYWORD_PATTERN = (
    r"commit|checksum|digest|revision|\b(sha\d*|md5|hash|etag|uuid)\b|(\b|_)id\b"
)
# Words in a path or a value that mark it as made up.
_PLACEHOLDER_PATTERN = (
    "test|example|sample|fixture|mock|dummy|placeholder|change_?me|your|xxxx"
)
# How the keys of widely used services begin.
_KEY_PREFIX_PATTERN = (
    "^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|eyJ)"
)


@dataclass(frozen=True)
class SecretModel:
    """A trained forest, and the dictionary that its features were measured with."""

    forest: Forest
    dictionary: tuple[str, ...]


def find_common_words(documents: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """A dictionary: the most frequent lower-case words of 3 to 8 letters in all ``documents``."""
    letters = _char_class(string.ascii_lowercase)
    word = rf"(?<= ){letters}{{{_WORD_LENGTHS[0]},{_WORD_LENGTHS[-1]}}}+(?= )"
    words = documents.select(
        explode(regexp_extract_all("text", lit(word), 0)).alias("word")
    )
    top = words.groupBy("word").count().orderBy(desc("count"), "word").limit(count)
    return [row.word for row in top.collect()]


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = MAX_FINDINGS,
    trees: int = 25,
    depth: int = 8,
) -> SecretModel:
    """Learn from labelled findings: ``path, before, value, after, is_secret``.

    :func:`secret_candidates` gives the first four columns. Up to ``max_findings`` distinct findings
    are used, chosen by a hash. Those with a null value or label are ignored. Without any, the model
    removes nothing. Of the dictionary, the words of 3 to 8 letters from a to z count.
    """
    words = {word.lower() for word in dictionary if len(word) in _WORD_LENGTHS}
    words = tuple(sorted(word for word in words if re.fullmatch("[a-z]+", word)))
    columns = ["path", "before", "value", "after", "is_secret"]
    labelled = (
        findings.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
    )
    sample = labelled.orderBy(xxhash64(*columns)).limit(max_findings)
    features = _features(words)
    examples = materialize_step(
        sample.withColumns(features).select(*features, "is_secret")
    )
    if examples.isEmpty():
        return SecretModel(Forest(("1",)), words)
    return SecretModel(
        train_forest(examples, list(features), "is_secret", trees, depth), words
    )


def scan_secrets(
    documents: DataFrame, model: SecretModel, path: str = "path", min_score: float = 0.5
) -> DataFrame:
    """``doc_id, path, start, length, masked, score`` for each candidate that the forest accepts.

    ``path`` names the column that says where a document is from. ``start`` counts characters from
    0, ``masked`` shows only the first four, and ``score`` is the share of trees that vote for a
    secret. Null and empty texts have no findings, a null path reads as empty, and repeated rows
    are reported once. Other columns are ignored.
    """
    # Measuring before the window keeps the score's filter from being rewritten in terms of the
    # raw columns, which would repeat each measure at every node of every tree.
    measured = _with_start_offsets(
        _extract_matches(documents, path).withColumns(_features(model.dictionary))
    )
    return measured.select(
        given_id("doc_id").alias("doc_id"),
        "path",
        "start",
        "length",
        concat(left("value", lit(4)), lit("…")).alias("masked"),
        model.forest.vote_share().alias("score"),
    ).filter(col("score") >= min_score)


def find_secret_candidates(documents: DataFrame, path: str = "path") -> DataFrame:
    """``doc_id, path, start, before, value, after`` for all candidates, ready to be labelled."""
    return _with_start_offsets(_extract_matches(documents, path)).select(
        given_id("doc_id").alias("doc_id"), "path", "start", "before", "value", "after"
    )


def _extract_matches(documents: DataFrame, path: str) -> DataFrame:
    """One row per candidate, with the text on either side up to the next candidate."""
    found = documents.select(
        "doc_id",
        "text",
        col(path).cast("string").alias("path"),
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0).alias("values"),
    )
    gaps = when(F.size("values") > 0, split("text", _CANDIDATE_PATTERN))
    matches = found.select(
        *document_key(), "path", "values", gaps.alias("gaps")
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "path",
        "gaps",
        posexplode_outer("values").alias("number", "value"),
    )
    gap_before, gap_after = (get("gaps", col("number") + step) for step in (0, 1))
    return (
        matches.filter(col("value").isNotNull())
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "path",
            "number",
            "value",
            F.length(gap_before).alias("gap"),
            right(gap_before, lit(CONTEXT_CHARS)).alias("before"),
            left(gap_after, lit(CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
    )


def _with_start_offsets(matches: DataFrame) -> DataFrame:
    so_far = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "path").orderBy("number")
    end = F.sum(col("gap") + F.length("value")).over(so_far)
    return matches.withColumn("start", end - F.length("value"))


def _features(dictionary: tuple[str, ...]) -> dict[str, Column]:
    value, length = col("value"), F.length("value")
    path, before, after = (
        lower(coalesce(name, lit(""))) for name in ("path", "before", "after")
    )
    before = right(before, lit(CONTEXT_CHARS))
    after = left(after, lit(CONTEXT_CHARS))

    def per_character(amount: Column) -> Column:
        return amount / greatest(length, lit(1))

    def share(pattern: str) -> Column:
        return per_character(regexp_count(value, lit(pattern)))

    flags = {
        "key_prefix": value.rlike(_KEY_PREFIX_PATTERN),
        "sample_value": lower(value).rlike(_PLACEHOLDER_PATTERN),
        "sample_path": path.rlike(rf"(\b|_)({_PLACEHOLDER_PATTERN})"),
        "assigned": before.rlike("""[=:] ?["']?$"""),
        "secret_word_before": before.rlike(
            rf"({_SECRET_KEYWORD_PATTERN})\w*\W{{0,5}}$"
        ),
        "secret_word_near": concat_ws(" ", before, after).rlike(
            _SECRET_KEYWORD_PATTERN
        ),
        "harmless_word_near": concat_ws(" ", before, after).rlike(
            _BENIGN_KEYWORD_PATTERN
        ),
    }
    return {
        "length": length,
        "digit_share": share("[0-9]"),
        "upper_case_share": share("[A-Z]"),
        "symbol_share": share(r"\p{Punct}"),
        "hex_share": share("[0-9a-fA-F]"),
        "vowel_share": share("[aeiouAEIOU]"),
        "digit_transitions": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeated_characters": share(r"(.)(?=\1)"),
        "dictionary_coverage": per_character(_count_dictionary_chars(dictionary)),
    } | {name: flag.cast("int") for name, flag in flags.items()}


def _count_dictionary_chars(dictionary: tuple[str, ...]) -> Column:
    """How many characters of ``value`` lie inside some dictionary word."""
    listed = ", ".join(f"'{word}'" for word in dictionary) or "NULL"
    longest_first = " ".join(
        f"WHEN left(ahead, {size}) IN ({listed}) THEN least({size}, length(ahead))"
        for size in reversed(_WORD_LENGTHS)
    )
    return expr(f"""
        aggregate(
            transform(
                regexp_extract_all(lower(value), '(?=(.{{1,{_WORD_LENGTHS[-1]}}}))', 1),
                ahead -> CASE {longest_first} ELSE 0 END),
            named_struct('covered', 0, 'reach', 0),
            (state, word) -> named_struct(
                'covered', state.covered + int(greatest(state.reach, word) > 0),
                'reach', greatest(state.reach, word, 1) - 1),
            state -> state.covered)""")
