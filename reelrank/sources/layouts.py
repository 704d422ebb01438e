"""Schemas and validation rules for the dataset's three CSV layouts."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A CSV column, mapping its header name to a table column name and type.

    If ``pattern`` is set, the unquoted value must match it or the line is rejected with ``reason``.
    """

    heading: str
    name: str
    type: str
    pattern: str | None = None
    reason: str | None = None


@dataclass(frozen=True)
class Layout:
    """The file name and ordered fields of one type of CSV file."""

    file_name: str
    fields: tuple[Field, ...]

    @property
    def header(self) -> str:
        """The expected CSV header line."""
        return ",".join(field.heading for field in self.fields)

    @property
    def names(self) -> list[str]:
        """The column names in the target table."""
        return [field.name for field in self.fields]


_ID_PATTERN = "[0-9]{1,18}"
# Empty, or 0.5 to 5 in increments of 0.5 with optional zero padding, such as 4, 2.50 or 03.0.
_RATING_PATTERN = r"(?:0*(?:[1-5](?:\.0+)?|[0-4]\.50*))?"
_EPOCH_SECONDS_PATTERN = "[0-9]{0,10}"

_USER = Field("userId", "user_id", "BIGINT", _ID_PATTERN, "id")
_MOVIE = Field("movieId", "movie_id", "BIGINT", _ID_PATTERN, "id")
_RATING = Field("rating", "rating", "DOUBLE", _RATING_PATTERN, "rating")
_TIME = Field("timestamp", "ts", "BIGINT", _EPOCH_SECONDS_PATTERN, "time")
_TITLE = Field("title", "title", "STRING")
_GENRES = Field("genres", "genres", "STRING")
_TAG = Field("tag", "tag", "STRING")

RATINGS = Layout("ratings.csv", (_USER, _MOVIE, _RATING, _TIME))
MOVIES = Layout("movies.csv", (_MOVIE, _TITLE, _GENRES))
TAGS = Layout("tags.csv", (_USER, _MOVIE, _TAG, _TIME))

TABLE_LAYOUTS = {"ratings": RATINGS, "movies": MOVIES, "movie_tags": TAGS}
