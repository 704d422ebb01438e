"""Bitsets of small non-negative integers, such as ranks, stored as arrays of 64-bit words.

Unlike ``collect_set``, the aggregation buffer is fixed-width, so Spark uses code-generated hash
aggregation and does not fall back to sort-based aggregation when there are many groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    expr,
    get,
    getbit,
    lit,
    sequence,
    shiftright,
    zeroifnull,
)

from reelrank.functions.columns import ColumnOrName


def collect_bitset(col_name: str, max_value: int) -> Column:
    """Aggregate a column's non-null values, from 0 to ``max_value``, into a bitset."""
    words = [
        expr(f"bit_or(if({col_name} div 64 = {i}, shiftleft(1L, {col_name} % 64), 0L))")
        for i in range(max_value // 64 + 1)
    ]
    return array(*words)


def bitset_size(bitset: ColumnOrName) -> Column:
    """Count the values in a bitset."""
    return aggregate(bitset, lit(0), lambda acc, word: acc + bit_count(word))


def bitset_intersection_size(left: str, right: str, max_value: int) -> Column:
    """Return the intersection size of two bitset columns with values up to ``max_value``."""
    bit_counts = [
        f"bit_count({left}[{i}] & {right}[{i}])" for i in range(max_value // 64 + 1)
    ]
    return expr(" + ".join(bit_counts))


def first_missing_values(bitset: str, count: int) -> Column:
    """Return the ``count`` smallest positive integers missing from the bitset column."""
    size = bitset_size(bitset)

    def is_missing(value: Column) -> Column:
        word = zeroifnull(get(bitset, shiftright(value, 6)))
        return getbit(word, value % 64) == 0

    return F.slice(F.filter(sequence(lit(1), size + count), is_missing), 1, count)
