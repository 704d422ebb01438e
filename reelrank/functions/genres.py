"""Expressions for the catalogue's pipe-delimited genre strings, such as ``Saga|Farce``.

Tokens are not normalized: empty and duplicate tokens are kept, whitespace is not trimmed, and a
null string yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, split

from reelrank.functions.columns import ColumnOrName


def split_genres(genres: ColumnOrName = "genres") -> Column:
    """Split a genre string into an array of tokens, preserving order."""
    return split(genres, r"\|")


def genre_count(genres: ColumnOrName = "genres") -> Column:
    """Return the number of genre tokens, or null for null input."""
    return array_size(split_genres(genres))
