"""Test the file-based jobs: their outputs, failure recovery and reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from reelrank.jobs import exploration
from reelrank.jobs.exploration import (
    build_stages,
    replace_with_genre_rows,
    run_exploration,
    save_dated_ratings,
)
from reelrank.jobs.ingest import IncrementalFileLoader, load_movies
from reelrank.jobs.recall_rules import run_recall_rules
from reelrank.jobs.upserts import (
    Catalogue,
    CurrentRatings,
    DailyTotals,
    catch_up,
    split_daily_batches,
)
from reelrank.operators.aggregates import explode_genres, sum_aggs
from reelrank.operators.merging import LayeredTable
from reelrank.operators.periods import filter_date_range
from reelrank.plans.profile.genres import genre_distribution
from reelrank.plans.profile.popularity import REPORT_PERIOD, period_top
from reelrank.plans.recall.hot import REPORT_HOUR, hourly_hot
from reelrank.plans.recall.quality import quality_candidates
from reelrank.plans.recall.weekly import weekly_top
from reelrank.sources.csv_files import read_csv
from reelrank.sources.layouts import MOVIES, RATINGS, TAGS
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.saved_table import BatchId, VersionedTable
from tests.support import collect_multiset, epoch, sample_dir, table, collect_tuples


def explode_then_fail(rows):
    """Simulate a job that fails while writing the per-genre rows."""
    failing_expr = expr("if(movie_id = 9, raise_error('stopped'), rating)")
    return explode_genres(rows).withColumn("rating", failing_expr)


def test_recall_job_saves_all_three_lists_and_overwrites_on_rerun(
    spark, csv_dir, tmp_path
):
    inputs = read_csv(spark, csv_dir, RATINGS), read_csv(spark, csv_dir, MOVIES)
    run_recall_rules(spark, csv_dir, tmp_path, REPORT_HOUR - 3600)
    report = run_recall_rules(spark, csv_dir, tmp_path, REPORT_HOUR)

    recall_lists = VersionedTable(spark, tmp_path / "lists").read()
    expected = {
        "weekly": collect_multiset(weekly_top(*inputs)),
        "quality": collect_multiset(quality_candidates(*inputs)),
        "hot": collect_multiset(hourly_hot(*inputs, REPORT_HOUR)),
    }
    for name, rows in expected.items():
        assert (
            collect_multiset(
                recall_lists.filter(recall_lists.list_name == name).drop("list_name")
            )
            == rows
        )
    assert collect_multiset(spark.table("weekly_top")) == expected["weekly"]
    assert collect_multiset(spark.table("quality_candidates")) == expected["quality"]
    assert (len(report.week), report.week[0]) == (7, date(2015, 3, 31))
    assert report.quality_count == len(expected["quality"])


def test_recall_job_validates_unused_columns(spark, tmp_path):
    # Synthetic input with a deliberately malformed user ID.
    (tmp_path / "ratings.csv").write_text(f"{RATINGS.header}\nnobody,1,4.0,5\n")
    (tmp_path / "movies.csv").write_text(f"{MOVIES.header}\n2,Other,Saga\n")
    with pytest.raises(Exception, match="MALFORMED"):
        run_recall_rules(spark, tmp_path, tmp_path / "out", REPORT_HOUR)
    assert not (tmp_path / "out").exists()


def test_exploration_saves_both_charts(spark, csv_dir, tmp_path):
    inputs = read_csv(spark, csv_dir, RATINGS), read_csv(spark, csv_dir, MOVIES)
    result = run_exploration(spark, csv_dir, tmp_path / "stages", tmp_path / "out")
    assert set(collect_multiset(result.previews, "table_name").values()) == {5}
    assert collect_multiset(result.bar) == collect_multiset(
        period_top(*inputs, *REPORT_PERIOD)
    )
    assert collect_multiset(result.pie) == collect_multiset(genre_distribution(*inputs))

    rerun = run_exploration(
        spark, csv_dir, tmp_path / "stages", tmp_path, resume=True, seed=1
    )
    assert collect_tuples(rerun.pie) != collect_tuples(result.pie) and collect_multiset(
        rerun.pie
    ) == collect_multiset(result.pie)


def test_resume_rebuilds_only_partially_written_stage(spark, messy_dir, tmp_path):
    inputs = read_ratings_and_movies(spark, messy_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(exploration, "explode_genres", explode_then_fail)
        build_stages(*inputs, tmp_path / "stopped")
    assert (tmp_path / "stopped" / "by_genre").exists()

    resumed = build_stages(*inputs, tmp_path / "stopped", resume=True)
    baseline = build_stages(*inputs, tmp_path / "unbroken")
    assert [stage.reused for stage in resumed.values()] == [True, True, False]
    assert collect_multiset(resumed["by_genre"].rows) == collect_multiset(
        baseline["by_genre"].rows
    )


def test_resume_does_not_reuse_stale_downstream_stages(spark, messy_dir, tmp_path):
    ratings, movies = read_ratings_and_movies(spark, messy_dir)
    build_stages(ratings, movies, tmp_path)
    updated_ratings = ratings.filter("user_id = 77")
    build_stages(updated_ratings, movies, tmp_path, through="joined")
    resumed = build_stages(updated_ratings, movies, tmp_path, resume=True)
    assert [stage.reused for stage in resumed.values()] == [True, False, False]
    assert resumed["dated"].rows.count() == 1


def test_resume_rebuilds_stages_when_input_files_or_time_zone_change(spark, tmp_path):
    inputs = {RATINGS: "1,2,4.0,86399", MOVIES: "2,Other,Saga", TAGS: "1,2,fine,5"}
    for layout, line in inputs.items():
        (tmp_path / layout.file_name).write_text(f"{layout.header}\n{line}\n")

    def resume_and_get_versions(**options) -> list[int]:
        run_exploration(
            spark, tmp_path, tmp_path / "stages", tmp_path, resume=True, **options
        )
        stage_names = ("previews", *exploration.STAGES)
        return [
            VersionedTable(spark, tmp_path / "stages" / name).version()
            for name in stage_names
        ]

    assert resume_and_get_versions() == resume_and_get_versions() == [1, 1, 1, 1]
    assert resume_and_get_versions(zone="Asia/Shanghai") == [1, 1, 2, 2]
    (tmp_path / "ratings.csv").write_text(f"{RATINGS.header}\n1,2,0.5,7\n")
    assert resume_and_get_versions(zone="Asia/Shanghai") == [2, 2, 3, 3]


def test_dated_stage_is_sorted_by_time_and_prunes_partitions(spark, tmp_path):
    ratings, movies = read_ratings_and_movies(spark, sample_dir("sf0.001"))
    dated_table = save_dated_ratings(ratings, movies, tmp_path)
    period_df = dated_table.between(*REPORT_PERIOD)
    assert all("=1996/" in path for path in period_df.inputFiles())
    expected = sorted(
        collect_tuples(filter_date_range(dated_table.read(), *REPORT_PERIOD), "ts")
    )
    assert expected and collect_tuples(period_df, "ts") == expected


def test_failed_overwrite_leaves_dated_table_intact(spark, messy_dir, tmp_path):
    dated_table = save_dated_ratings(
        *read_ratings_and_movies(spark, messy_dir), tmp_path
    )
    original_rows = collect_multiset(dated_table.read())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(exploration, "explode_genres", explode_then_fail)
        replace_with_genre_rows(dated_table)
    assert collect_multiset(VersionedTable(spark, tmp_path).read()) == original_rows
    assert replace_with_genre_rows(replace_with_genre_rows(dated_table)).version() == 2


def test_rerun_loads_only_new_files(spark, tmp_path):
    # Synthetic files: one with a malformed line, one without a header, and one that arrives later.
    initial_lines = [
        (1, 1, RATINGS.header),
        (1, 2, "1,1,4.0,5"),
        (1, 3, "junk"),
        (2, 1, "2,2,4.0,5"),
    ]
    new_lines = [(3, 1, RATINGS.header), (3, 2, "1,1,4.0,5")]
    for lines in (initial_lines, initial_lines + new_lines, initial_lines + new_lines):
        loader = IncrementalFileLoader(spark, tmp_path, RATINGS).load(
            table(spark, "rating_lines", lines)
        )
    assert sorted(collect_tuples(loader.rows(), "file_id", "line_no")) == [
        (1, 2),
        (3, 2),
    ]
    expected_rejects = [(1, 3, "shape", "junk"), (2, 1, "header", "2,2,4.0,5")]
    assert sorted(collect_tuples(loader.quarantine())) == expected_rejects


def test_late_arriving_catalogue_file_does_not_overwrite_newer_data(spark, tmp_path):
    for file_id in (2, 1):
        lines = [
            (file_id, 1, MOVIES.header),
            (file_id, 2, f"7,From file {file_id},Saga"),
        ]
        catalogue = load_movies(table(spark, "movie_lines", lines), tmp_path)
    assert collect_tuples(catalogue) == [(7, "From file 2", "Saga")]


def test_layer_compaction_preserves_table_contents(spark, tmp_path):
    def sum_totals_by_id(rows):
        return rows.groupBy("id").agg(*sum_aggs("total"))

    layered_table = LayeredTable(
        spark, tmp_path, ["id"], sum_totals_by_id, max_layers=2
    )
    layered_table.start(spark.range(2).selectExpr("id", "10L AS total"))
    for batch_number in (0, 1, 1, 2, 0, 3):
        layered_table.merge(
            spark.range(1, 3).selectExpr("id", "1L AS total"),
            BatchId("feed", batch_number),
        )
    assert sorted(collect_tuples(layered_table.read())) == [(0, 10), (1, 14), (2, 4)]
    assert len(layered_table.table.parts()) == 2


def test_late_arriving_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    current_ratings = CurrentRatings(spark, tmp_path)
    current_ratings.start(
        table(spark, "ratings", [(1, 1, 3.0, 20), (1, 2, 3.0, 20), (1, 3, 3.0, 20)])
    )
    updates = [(1, 1, 5.0, 10), (1, 2, 4.0, 20), (1, 3, None, 30), (2, 1, 1.0, 5)]
    current_ratings.merge(table(spark, "ratings", updates), BatchId("monday"))
    expected = [(1, 1, 3.0, 20), (1, 2, 4.0, 20), (1, 3, 3.0, 20), (2, 1, 1.0, 5)]
    assert sorted(collect_tuples(current_ratings.read())) == expected


def test_stale_edit_does_not_restore_deleted_movie(spark, tmp_path):
    catalogue = Catalogue(spark, tmp_path)
    catalogue.start(table(spark, "movies", [(1, "Gone", "Saga"), (2, "Kept", "Saga")]))
    for edit in [(1, 1, None, None, True, 20), (2, 1, "Stale", "Saga", False, 10)]:
        catalogue.merge(table(spark, "movie_edits", [edit]), BatchId("edits", edit[0]))
    assert collect_tuples(catalogue.read()) == [(2, "Kept", "Saga")]


def test_daily_totals_deduplicate_events_and_rewrite_only_affected_months(
    spark, tmp_path
):
    january_ts, march_ts, april_ts = (epoch(f"2015-0{month}-10") for month in (1, 3, 4))
    history = table(spark, "ratings", [(1, 7, 4.0, january_ts), (1, 7, 3.0, march_ts)])
    morning_events = [(1, 2, 7, 1.0, march_ts, april_ts)] * 2
    evening_events = [(2, 3, 7, 5.0, march_ts, april_ts + 60000)]

    january_files = set()
    for events in (
        [],
        morning_events,
        morning_events + evening_events,
        morning_events + evening_events,
    ):
        batches = split_daily_batches(table(spark, "rating_feed", events))
        totals = catch_up(DailyTotals(spark, tmp_path), history, batches)
        january_files |= {path for path in totals.inputFiles() if "2015-01" in path}
    assert sorted(collect_tuples(totals)) == [
        (date(2015, 1, 10), 7, 1, 0, 4.0),
        (date(2015, 3, 10), 7, 3, 1, 9.0),
    ]
    assert len(january_files) == 1
