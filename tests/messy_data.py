"""Small synthetic tables covering every data quality issue that the library tolerates.

The ratings are skewed: one movie, one user and one duplicated row each make up a large share.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import arrow_table, epoch

HOT_MOVIE, HOT_USER = 2**40, 2**41
FEED_START = epoch("2015-03-31T12:00")

_GENRES = [
    "Saga",
    "Farce|Saga",
    "Saga|Saga",
    " Saga|saga",
    "|Fable|",
    "Rêverie",
    "",
    None,
]
_TEXTS = [
    'Say "Hi", Bob',
    "back\\slash\\",
    " padded ",
    "PADDED",
    "tab\t",
    "ÉCHO 🍿",
    "ｚ",
    "",
    None,
]
_STARS = [None, 0.5, 1.0, 1.5, 2.5] + [3.0, 3.5, 4.0, 4.5, 5.0] * 8

# Synthetic CSV lines: a mix of valid and deliberately malformed records.
_RATING_LINES = [
    "1,1,4.0,1427792400",
    '"2","1","05.00",""',
    "3,2,,7",
    "3,2,,7",
    "4,3,2.50,999999999",
    "5,3,4,9999999999",
    "",
    None,
    "1;1;4.0;5",
    '1,"1,4.0,5',
    '1,1,"3,5",5',
    " 1,1,4.0,5",
    "1234567890123456789,1,4.0,5",
    "١,1,4.0,5",
    "1,1,5.5,5",
    "1,1,.5,5",
    "1,1,4.0,1427792400000",
    "1,1,4.0,5\n",
]
_MOVIE_LINES = [
    "1,First,Saga",
    '01,"Say ""Hi"", Bob",Saga|Farce',
    '2,"""",""',
    "3,back\\slash\\, Saga",
    f'4,"{"long, " * 3000}",Fable',
    '5,stray"quote,Saga',
    "x,Lettered,Saga",
    "6,Short",
]
_TAG_LINES = [
    "1,1,null,5",
    '1,1," a, ""b"" ",',
    '1,2,"",5',
    "1,2,🍿\t,5",
    "1,2,a,b,5",
    "1,2,a,-1",
]


def write_messy_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all eight tables to ``output_dir`` as Parquet files."""
    rng = Random(seed)
    movies = [
        (movie_id, rng.choice(_TEXTS), _GENRES[movie_id % len(_GENRES)])
        for movie_id in range(-1, 40)
    ]
    tables = {
        "movies": [(HOT_MOVIE, "Hot", "Saga|Farce|Fable"), *movies],
        "ratings": _generate_ratings(rng),
        "movie_tags": [
            (
                rng.randrange(9),
                _random_movie_id(rng),
                rng.choice(_TEXTS),
                rng.choice([None, 5]),
            )
            for _ in range(300)
        ],
        "rating_feed": _generate_feed(rng),
        "movie_edits": [
            (edit_id, rng.randrange(30, 50), rng.choice(_TEXTS), rng.choice(_GENRES))
            + (rng.random() < 0.3, FEED_START + rng.randrange(4))
            for edit_id in range(60)
        ],
        "rating_lines": _generate_raw_lines(
            "userId,movieId,rating,timestamp", _RATING_LINES
        ),
        "movie_lines": _generate_raw_lines("movieId,title,genres", _MOVIE_LINES),
        "tag_lines": _generate_raw_lines("userId,movieId,tag,timestamp", _TAG_LINES),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")


def _random_movie_id(rng: Random) -> int:
    """Sample a movie ID. Regular IDs from 40 up are not in ``movies``; IDs below 2 are never rated."""
    return HOT_MOVIE if rng.random() < 1 / 3 else rng.randrange(2, 44)


def _generate_ratings(rng: Random) -> list[tuple]:
    periods = [
        (epoch("1996-06-22"), 9 * 86400),
        (999_998_000, 4000),
        (epoch("2011-12-29"), 3 * 86400),
        (epoch("2015-02-20"), 39 * 86400),
        (epoch("2015-03-31T08:55"), 4200),
    ]
    rows = []
    for _ in range(1500):
        start, duration = rng.choice(periods)
        ts = None if rng.random() < 0.05 else start + rng.randrange(duration)
        user_id = HOT_USER if rng.random() < 1 / 3 else rng.randrange(45)
        rows.append((user_id, _random_movie_id(rng), rng.choice(_STARS), ts))
    five_star_ratings = [
        (user_id, movie_id, 5.0, 10**9 + user_id)
        for user_id in range(25)
        for movie_id in (2, 3, 4)
    ]
    duplicates = [(HOT_USER, HOT_MOVIE, 4.5, epoch("2015-03-31T09:30"))] * 700
    edge_cases = [
        (1, 99, 5.0, 9_999_999_999),
        (1, 7, 5.0, epoch("2015-04-02")),
        (77, 2, None, None),
    ]
    return rows + five_star_ratings + duplicates + edge_cases


def _generate_feed(rng: Random) -> list[tuple]:
    rows = []
    for event_id in rng.sample(range(400), 400):
        received_ts = FEED_START + 300 * rng.randrange(200)
        delay = rng.choice([None, -1, 0, 30, 900, 3000, 7200, 7201, 12 * 86400])
        event_ts = None if delay is None else received_ts - delay
        row = (
            event_id,
            rng.randrange(60),
            _random_movie_id(rng),
            rng.choice(_STARS),
            event_ts,
            received_ts,
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_raw_lines(header: str, lines: list[str | None]) -> list[tuple]:
    """Generate lines for four files, with a valid, repeated, missing and reversed header."""
    reversed_header = ",".join(reversed(header.split(",")))
    files = [
        [header, *lines],
        [header, lines[2], header],
        lines,
        [reversed_header, *lines],
    ]
    return [
        (file_id, line_no, text)
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, 1)
    ]
