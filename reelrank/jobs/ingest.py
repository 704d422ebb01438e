"""Ingest raw CSV dumps into typed tables, quarantining invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from reelrank.operators.joins import join_lookup
from reelrank.operators.merging import latest_by_key
from reelrank.plans.recall.weekly import weekly_top
from reelrank.sources.layouts import MOVIES, RATINGS, TAGS, Layout
from reelrank.sources.raw_lines import ACCEPTED, HEADER, REJECTED, validate_lines
from reelrank.sources.tables import read_table
from reelrank.storage.saved_table import VersionedTable
from reelrank.storage.scratch import materialize, create_scratch_folder

REJECT_COLUMNS = ("file_id", "line_no", "reason", "line_text")


class IncrementalFileLoader:
    """Incrementally loads files that share a layout into a versioned table at ``path``.

    Each load validates every line once and writes accepted rows, rejected lines and headers to
    separate partitions in a single commit. Files are therefore loaded atomically, and a file's
    header or rejected lines mark it as processed.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self._table = VersionedTable(spark, path)
        self._layout = layout

    def load(self, lines: DataFrame) -> IncrementalFileLoader:
        """Load ``file_id, line_no, line_text`` rows, skipping files that are already loaded."""
        if self._table.exists():
            lines = join_lookup(
                lines, materialize(self.file_ids()), "file_id", "left_anti"
            )
        outcome = col("outcome")
        validated = validate_lines(lines, self._layout).withColumn(
            "line_text", when(outcome == REJECTED, col("line_text"))
        )
        self._table.put(validated, concat(outcome, lit(f"-{self._table.version()}")))
        return self

    def rows(self) -> DataFrame:
        """Return the accepted rows: ``file_id``, ``line_no`` and the layout's typed columns."""
        return self._read(ACCEPTED).select("file_id", "line_no", *self._layout.names)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines: ``file_id, line_no, reason, line_text``."""
        return self._read(REJECTED).select(*REJECT_COLUMNS)

    def file_ids(self) -> DataFrame:
        """Return the IDs of processed files without scanning the accepted rows."""
        return self._read(HEADER, REJECTED).select("file_id").distinct()

    def _read(self, *outcomes: str) -> DataFrame:
        return self._table.read(
            partition
            for partition in self._table.parts()
            if partition.startswith(outcomes)
        )


def find_rejected_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return invalid lines without loading anything: ``file_id, line_no, reason, line_text``."""
    return (
        validate_lines(lines, layout)
        .filter(col("outcome") == REJECTED)
        .select(*REJECT_COLUMNS)
    )


def load_ratings(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load new rating files into ``<output_dir>/rating_files`` and return all loaded ratings."""
    loader = IncrementalFileLoader(
        lines.sparkSession, f"{output_dir}/rating_files", RATINGS
    )
    return loader.load(lines).rows().drop("line_no")


def load_tags(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load new tag files into ``<output_dir>/tag_files`` and return all loaded tags."""
    loader = IncrementalFileLoader(lines.sparkSession, f"{output_dir}/tag_files", TAGS)
    return loader.load(lines).rows().select(*TAGS.names)


def load_movies(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load new catalogue files into ``<output_dir>/movie_files`` and return the catalogue.

    The latest row per movie, by ``file_id`` then ``line_no``, is saved to ``<output_dir>/movies``.
    """
    movie_rows = (
        IncrementalFileLoader(lines.sparkSession, f"{output_dir}/movie_files", MOVIES)
        .load(lines)
        .rows()
    )
    catalogue = latest_by_key(movie_rows, ["movie_id"], ["file_id", "line_no"]).select(
        *MOVIES.names
    )
    return (
        VersionedTable(lines.sparkSession, f"{output_dir}/movies")
        .replace(catalogue)
        .read()
    )


def weekly_top_from_dump(
    rating_lines: DataFrame, movie_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Load both dumps into ``output_dir``; save the weekly list to ``<output_dir>/weekly_top``."""
    top_movies = weekly_top(
        load_ratings(rating_lines, output_dir), load_movies(movie_lines, output_dir)
    )
    return (
        VersionedTable(top_movies.sparkSession, f"{output_dir}/weekly_top")
        .replace(top_movies)
        .read()
    )


def loaded_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed ratings from the raw rating files."""
    return load_ratings(
        read_table(spark, data_dir, "rating_lines"),
        create_scratch_folder(spark, "load"),
    )


def loaded_movies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalogue files, deduplicated to one row per movie."""
    return load_movies(
        read_table(spark, data_dir, "movie_lines"), create_scratch_folder(spark, "load")
    )


def loaded_tags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed tags from the raw tag files, preserving the tag text."""
    return load_tags(
        read_table(spark, data_dir, "tag_lines"), create_scratch_folder(spark, "load")
    )


def rating_line_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid raw rating lines with their file, line number and rejection reason."""
    return find_rejected_lines(read_table(spark, data_dir, "rating_lines"), RATINGS)


def weekly_top_from_dump_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly top 500 from the raw rating and catalogue files."""
    return weekly_top_from_dump(
        read_table(spark, data_dir, "rating_lines"),
        read_table(spark, data_dir, "movie_lines"),
        create_scratch_folder(spark, "load"),
    )
