"""Exploratory analysis job that builds the data for two charts through persisted stages.

The stages are ``joined`` (ratings joined to movies), ``dated`` (adds date key and weekday) and
``by_genre`` (exploded by genre). Each stage reads the previous stage's persisted output.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64, zeroifnull

from reelrank.functions.calendar import UTC
from reelrank.operators.aggregates import explode_genres, rating_sums
from reelrank.operators.joins import join_movies
from reelrank.plans.profile.facts import with_calendar_columns
from reelrank.plans.profile.genres import with_shares
from reelrank.plans.profile.inputs import preview_inputs
from reelrank.plans.profile.popularity import REPORT_PERIOD, top_movies_for_chart
from reelrank.sources.csv_files import read_csv
from reelrank.sources.file_facts import fingerprint
from reelrank.sources.layouts import MOVIES, RATINGS, TAGS
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.dated_table import YearPartitionedTable, in_time_order
from reelrank.storage.saved_table import BatchId, VersionedTable
from reelrank.storage.scratch import materialize, create_scratch_folder

STAGES = ("joined", "dated", "by_genre")
# Each stage stores its input fingerprint as the batch number under this source name.
_ORIGIN = "origin"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A stage's output table and whether it was reused from an earlier run."""

    table: YearPartitionedTable
    reused: bool

    @property
    def rows(self) -> DataFrame:
        """All of the stage's rows."""
        return self.table.read()


@dataclass(frozen=True)
class ExplorationResult:
    """The input previews and the two saved chart tables."""

    previews: DataFrame
    bar: DataFrame
    pie: DataFrame

    def charts(self) -> DataFrame:
        """Union both chart tables into ``chart, label, slot, amount, share_pct``."""
        bar = self.bar.select(
            lit("bar").alias("chart"),
            col("movie_id").cast("string").alias("label"),
            "slot",
            col("rating_sum").alias("amount"),
        )
        pie = self.pie.select(
            lit("pie").alias("chart"),
            col("genre").alias("label"),
            col("rating_count").cast("double").alias("amount"),
            "share_pct",
        )
        return bar.unionByName(pie, allowMissingColumns=True)


def add_dates(joined: DataFrame, zone: str = UTC) -> DataFrame:
    """Add the date key and weekday columns to joined ratings."""
    return with_calendar_columns(joined, zone).drop("rating_date")


def build_stages(
    ratings: DataFrame,
    movies: DataFrame,
    stage_dir: str,
    *,
    resume: bool = False,
    through: str = STAGES[-1],
    zone: str = UTC,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, Stage]:
    """Build the stages up to and including ``through`` and save them under ``stage_dir``.

    With ``resume``, a committed stage is reused if its input files, time zone and upstream stage
    version are unchanged. A partially written stage has no commit, so it is rebuilt. ``prepare`` is
    applied to the inputs only if they need to be read.
    """
    transforms: dict[str, Callable[[DataFrame], DataFrame]] = {
        "joined": lambda df: join_movies(df, prepare(movies), in_time_order),
        "dated": partial(add_dates, zone=zone),
        "by_genre": explode_genres,
    }
    stages = {}
    df, input_fingerprint = ratings, fingerprint(ratings, movies)
    for name in STAGES[: STAGES.index(through) + 1]:
        table = YearPartitionedTable(ratings.sparkSession, f"{stage_dir}/{name}")
        reused = resume and table.last_batch(_ORIGIN) == input_fingerprint
        if not reused:
            source_df = prepare(df) if name == "joined" else df
            output_df = transforms[name](source_df)
            row_count = output_df.count() if name == "by_genre" else None
            table.save(
                output_df, BatchId(_ORIGIN, input_fingerprint), source_df, row_count
            )
        log.info("Stage %s was %s", name, "reused" if reused else "built")
        df, input_fingerprint = table.read(), zlib.crc32(
            f"{input_fingerprint} {table.version()} {zone}".encode()
        )
        stages[name] = Stage(table, reused)
    return stages


def summarize_stages(stages: dict[str, Stage]) -> DataFrame:
    """Compute control totals for each stage: ``stage, row_count, rating_sum, reused``."""
    totals = [
        stage.rows.agg(
            lit(name).alias("stage"),
            count("*").alias("row_count"),
            zeroifnull(F.sum("rating")).alias("rating_sum"),
            lit(stage.reused).alias("reused"),
        )
        for name, stage in stages.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def run_exploration(
    spark: SparkSession,
    input_dir: str,
    stage_dir: str,
    output_dir: str,
    *,
    period: tuple[date, date] = REPORT_PERIOD,
    resume: bool = False,
    seed: int = 42,
    zone: str = UTC,
    multi_line: bool = False,
) -> ExplorationResult:
    """Run the exploration job on ``ratings.csv``, ``movies.csv`` and ``tags.csv``.

    Saves the period's top ten movies to ``<output_dir>/bar`` and the genre shares to
    ``<output_dir>/pie``. Pie slices are ordered pseudo-randomly by ``seed`` to spread out the small
    ones. No CSV files are parsed if ``resume`` can reuse every stage.
    """
    inputs = [
        read_csv(spark, input_dir, layout, multi_line)
        for layout in (RATINGS, MOVIES, TAGS)
    ]
    preview_table = VersionedTable(spark, f"{stage_dir}/previews")
    input_fingerprint = fingerprint(*inputs)
    if not resume or preview_table.last_batch(_ORIGIN) != input_fingerprint:
        preview_table.replace(
            preview_inputs(*inputs), batch=BatchId(_ORIGIN, input_fingerprint)
        )
    previews = preview_table.read()
    log.info("The inputs begin with:\n%s", previews.toPandas().to_string(index=False))

    stages = build_stages(
        *inputs[:2], stage_dir, resume=resume, zone=zone, prepare=materialize
    )
    bar = top_movies_for_chart(
        rating_sums(stages["dated"].table.between(*period, zone))
    )
    genre_counts = (
        stages["by_genre"].rows.groupBy("genre").agg(count("*").alias("rating_count"))
    )
    pie = with_shares(genre_counts).orderBy(xxhash64(lit(seed), "genre"))
    return ExplorationResult(
        previews,
        bar=VersionedTable(spark, f"{output_dir}/bar").replace(bar).read(),
        pie=VersionedTable(spark, f"{output_dir}/pie").replace(pie).read(),
    )


def save_dated_ratings(
    ratings: DataFrame, movies: DataFrame, path: str, *, zone: str = UTC
) -> YearPartitionedTable:
    """Join ratings to movies, add date columns and overwrite the table at ``path``."""
    dated = add_dates(join_movies(ratings, movies, in_time_order), zone)
    return YearPartitionedTable(ratings.sparkSession, path).save(dated, source=ratings)


def replace_with_genre_rows(table: YearPartitionedTable) -> YearPartitionedTable:
    """Overwrite a dated table with its rows exploded by genre. No-op if already exploded."""
    dated = table.read()
    if "genres" not in dated.columns:
        return table
    by_genre = explode_genres(dated).select("genre", *dated.drop("genres").columns)
    return table.save(by_genre, source=dated, row_count=by_genre.count())


def dated_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and read back ratings enriched with movie details, date key and weekday."""
    path = create_scratch_folder(spark, "dated")
    return save_dated_ratings(*read_ratings_and_movies(spark, data_dir), path).read()


def dated_genre_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated ratings table after exploding it by genre in place."""
    path = create_scratch_folder(spark, "dated")
    table = save_dated_ratings(*read_ratings_and_movies(spark, data_dir), path)
    return replace_with_genre_rows(table).read()


def resumed_stage_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage control totals for a run that resumes after the ``dated`` stage."""
    ratings, movies = read_ratings_and_movies(spark, data_dir)
    stage_dir = create_scratch_folder(spark, "stages")
    build_stages(ratings, movies, stage_dir, through="dated")
    return summarize_stages(build_stages(ratings, movies, stage_dir, resume=True))
