"""Test that each CLI command runs its job and produces the expected output."""

from reelrank.cli import main
from reelrank.plans.recall.hot import REPORT_HOUR, hourly_hot
from reelrank.plans.recall.quality import quality_candidates
from reelrank.sources.csv_files import read_csv
from reelrank.sources.layouts import MOVIES, RATINGS, TAGS
from reelrank.sources.tables import read_ratings_and_movies, read_table
from reelrank.storage.saved_table import VersionedTable
from tests.messy_data import HOT_MOVIE
from tests.support import collect_multiset


def run(capsys, *argv) -> str:
    main([str(arg) for arg in argv])
    return capsys.readouterr().out


def test_list_prints_available_queries(capsys):
    assert "weekly_top " in run(capsys, "list")


def test_show_prints_saved_query_result(spark, messy_dir, tmp_path, capsys):
    output = run(capsys, "query", "period_top", "--data", messy_dir, "--save", tmp_path)
    assert str(HOT_MOVIE) in output and run(capsys, "show", tmp_path) == output


def test_sql_registers_rated_movies_view_and_functions(spark, messy_dir, capsys):
    sql = "SELECT weekday_name(max(ts)) AS last_day FROM rated_movies"
    assert "Thursday" in run(capsys, "sql", sql, "--data", messy_dir)


def test_recall_parses_hour_in_given_time_zone(spark, csv_dir, tmp_path, capsys):
    hour_args = ("--hour", "2015-03-31T17:00", "--zone", "Asia/Shanghai")
    run(capsys, "recall", "--input", csv_dir, "--output", tmp_path, *hour_args)
    recall_lists = VersionedTable(spark, tmp_path / "lists").read()
    assert (
        recall_lists.filter("list_name = 'hot' AND place = 1").first().movie_id
        == HOT_MOVIE
    )


def test_recall_applies_rule_options(spark, csv_dir, tmp_path, capsys):
    base_args = ("--input", csv_dir, "--output", tmp_path, "--hour", "2015-03-31T09:00")
    run(
        capsys,
        "recall",
        *base_args,
        "--bad-max",
        1.5,
        "--gravity",
        0.5,
        "--hot-size",
        3,
    )
    recall_lists = VersionedTable(spark, tmp_path / "lists").read()
    quality_rows, hot_rows = (
        collect_multiset(
            recall_lists.filter(recall_lists.list_name == name).drop("list_name")
        )
        for name in ("quality", "hot")
    )
    inputs = read_csv(spark, csv_dir, RATINGS), read_csv(spark, csv_dir, MOVIES)
    assert quality_rows == collect_multiset(quality_candidates(*inputs, bad_max=1.5))
    assert quality_rows != collect_multiset(quality_candidates(*inputs))
    assert hot_rows == collect_multiset(
        hourly_hot(*inputs, REPORT_HOUR, k=3, gravity=0.5)
    )


def test_sql_registers_fact_and_recall_list_views(spark, messy_dir, tmp_path, capsys):
    sql = """
        SELECT movie_id, quality.place, weekly.week_rating
        FROM quality_candidates AS quality JOIN weekly_top AS weekly USING (movie_id)
        WHERE movie_id IN (SELECT movie_id FROM rating_facts WHERE genre IS NOT NULL)
    """
    run(
        capsys,
        "sql",
        sql,
        "--data",
        messy_dir,
        "--save",
        tmp_path,
        "--days",
        2,
        "--max-pct",
        9,
    )
    expected = quality_candidates(
        *read_ratings_and_movies(spark, messy_dir), days=2, max_pct=9
    )
    assert (
        collect_multiset(VersionedTable(spark, tmp_path).read())
        == collect_multiset(expected)
        != {}
    )


def test_unused_lists_data_superseded_by_reruns(spark, tmp_path, capsys):
    for _ in range(3):
        VersionedTable(spark, tmp_path).replace(spark.range(1))
    assert len(run(capsys, "unused", tmp_path).splitlines()) == 2


def test_explore_filters_by_period(spark, csv_dir, tmp_path, capsys):
    path_args = (
        "--input",
        csv_dir,
        "--stages",
        tmp_path / "stages",
        "--output",
        tmp_path,
    )
    run(capsys, "explore", *path_args, "--period", "2015-04-02", "2015-04-02")
    assert VersionedTable(spark, tmp_path / "bar").read().collect() == [(7, 0, 5.0)]


def test_export_import_round_trip_preserves_rows(spark, messy_dir, tmp_path, capsys):
    run(capsys, "export", "--data", messy_dir, "--output", tmp_path / "csv")
    run(capsys, "import", "--input", tmp_path / "csv", "--data", tmp_path)
    original, imported = (
        read_table(spark, data_dir, "ratings") for data_dir in (messy_dir, tmp_path)
    )
    assert collect_multiset(imported) == collect_multiset(original)


def test_load_ingests_files_from_directory(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "tags-1.csv").write_text(f'{TAGS.header}\n1,2,"dark, long",3\n')
    path_args = ("--input", tmp_path / "in", "--output", tmp_path / "out")
    assert "dark, long" in run(capsys, "load", "tags", *path_args)


def test_merge_is_idempotent(spark, messy_dir, tmp_path, capsys):
    versions = []
    for _ in range(2):
        run(capsys, "merge", "catalogue", "--data", messy_dir, "--output", tmp_path)
        versions.append(VersionedTable(spark, tmp_path).version())
    assert versions == [4, 4]


def test_stream_processes_pending_input_files(spark, messy_dir, tmp_path, capsys):
    read_table(spark, messy_dir, "ratings").write.parquet(str(tmp_path / "inbox"))
    path_args = (
        "--data",
        messy_dir,
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "out",
    )
    assert "Saga" in run(capsys, "stream", "genres", *path_args)
