"""Test CSV I/O, raw line ingestion, versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from reelrank.session import overriding
from reelrank.sources.csv_files import read_csv, write_csv
from reelrank.sources.layouts import MOVIES, RATINGS
from reelrank.sources.raw_lines import validate_lines, read_lines
from reelrank.storage import saved_table
from reelrank.storage.saved_table import BatchId, VersionedTable
from reelrank.storage.scratch import (
    materialize_local,
    create_scratch_folder,
    get_shared_folder,
)
from tests.support import collect_multiset, table, collect_tuples


@pytest.mark.parametrize("last", ["one line", "two\nlines"])
def test_csv_round_trip_preserves_special_characters_in_titles(spark, tmp_path, last):
    titles = [
        'Say "Hi", Bob',
        '"',
        "a\\",
        '\\",',
        " padded\t",
        "Écho 🍿",
        "null",
        None,
        last,
    ]
    movies = table(
        spark, "movies", [(index, title, "A|B") for index, title in enumerate(titles)]
    )
    write_csv(movies, tmp_path, MOVIES)
    assert collect_multiset(
        read_csv(spark, tmp_path, MOVIES, multi_line="\n" in last)
    ) == collect_multiset(movies)


def test_large_movies_csv_is_splittable_despite_unescaped_quote(spark, tmp_path):
    lines = [MOVIES.header, *[f'{movie},"Quiet, The",Saga' for movie in range(500)]]
    lines[7] = '6,12" vinyl,Saga'
    (tmp_path / "movies.csv").write_text("\n".join(lines))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        movies = read_csv(spark, tmp_path, MOVIES)
        assert movies.rdd.getNumPartitions() > 4 and movies.count() == 500


def test_empty_csv_fields_are_null(spark, tmp_path):
    (tmp_path / "movies.csv").write_text('movieId,title,genres\r\n1,,""\r\n')
    assert collect_tuples(read_csv(spark, tmp_path, MOVIES)) == [(1, None, None)]


# Synthetic files that are deliberately malformed.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("movieId,userId,rating,timestamp\n1,2,3.5,4\n", "header does not conform"),
        ("1,2,3.5,4\n", "header does not conform"),
        (f"{RATINGS.header}\n1,2,good,4\n", "MALFORMED"),
        (f"{RATINGS.header}\n1,2,3.5\n", "MALFORMED"),
        (f"{RATINGS.header}\n1,2,NaN,4\n", "not a finite number"),
    ],
)
def test_read_csv_rejects_malformed_files(spark, tmp_path, text, complaint):
    (tmp_path / "ratings.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, tmp_path, RATINGS).collect()


def test_validate_lines_reports_first_rejection_reason(spark):
    # Synthetic lines that are deliberately malformed.
    expected_reasons = {
        '"7",08,2.50,': None,
        "": "empty",
        '1,2,3.5,"4': "shape",
        "x,2,9,later": "id",
        "1,2,4.500000000000000001,later": "rating",
        "1,2,0,4": "rating",
        "1,2,3.5,4 ": "time",
    }
    lines = [
        (1, line_no, text)
        for line_no, text in enumerate([RATINGS.header, *expected_reasons], 1)
    ]
    misplaced_header = [(2, 2, RATINGS.header)]
    validated = validate_lines(
        table(spark, "rating_lines", lines + misplaced_header), RATINGS
    )
    actual_reasons = dict(
        collect_tuples(validated.filter("line_no > 1"), "line_text", "reason")
    )
    assert actual_reasons == expected_reasons | {RATINGS.header: "header"}
    assert collect_tuples(validated.filter("outcome = 'accepted'"), *RATINGS.names) == [
        (7, 8, 2.5, None)
    ]


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 500)]
    (tmp_path / "ratings-0012.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "ratings-0013.csv").write_bytes(b"fine\n\xff\xfe\n")
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = collect_tuples(
            read_lines(spark, tmp_path).orderBy("file_id", "line_no")
        )
    numbered = [(12, line_no, text) for line_no, text in enumerate(lines, 1)]
    assert result == [*numbered, (13, 1, "fine"), (13, 2, None)]


def test_read_lines_rejects_duplicate_file_ids(spark, tmp_path):
    for name in ("a-1.csv", "b-1.csv"):
        (tmp_path / name).write_text("line\n")
    with pytest.raises(ValueError, match="number of its own"):
        read_lines(spark, tmp_path)


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path).replace(spark.range(3))
    snapshot = versioned_table.read()
    versioned_table.replace(snapshot.selectExpr("string(id * 2) AS doubled"))
    assert sorted(collect_tuples(VersionedTable(spark, tmp_path).read())) == [
        ("0",),
        ("2",),
        ("4",),
    ]
    assert sorted(collect_tuples(snapshot)) == [(0,), (1,), (2,)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        versioned_table.replace(
            spark.range(99).selectExpr("if(id < 98, id, raise_error('stopped')) AS id")
        )
    assert (versioned_table.version(), versioned_table.read().count()) == (1, 3)


def test_partitions_are_overwritten_independently_and_batch_ids_tracked(
    spark, tmp_path
):
    partition_key = (col("id") / 10).cast("int").cast("string")
    versioned_table = VersionedTable(spark, tmp_path).replace(
        spark.range(30), partition_key, BatchId("feed", 4)
    )
    versioned_table.put(spark.range(15, 16), partition_key)
    assert (
        versioned_table.read().count(),
        collect_tuples(versioned_table.read(["1", "absent"])),
    ) == (21, [(15,)])
    assert versioned_table.read([]).collect() == []
    assert [
        versioned_table.has(BatchId("feed", batch_no)) for batch_no in (3, 4, 5)
    ] == [True, True, False]


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved_table, "KEPT_VERSIONS", 1)
    previous_snapshot = VersionedTable(spark, tmp_path).replace(spark.range(7)).read()
    writer = VersionedTable(spark, tmp_path)
    for size in range(1, 5):
        writer.replace(spark.range(size))
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert (previous_snapshot.count(), writer.read().count(), writer.version()) == (
        7,
        4,
        5,
    )


def test_unused_folders_lists_earlier_runs_except_retained_versions(spark, tmp_path):
    snapshots = [
        VersionedTable(spark, tmp_path).replace(spark.range(size)).read()
        for size in (1, 2, 3)
    ]
    folders = [Path(df.inputFiles()[0]).parent.name for df in snapshots]
    (tmp_path / "data" / "notes").mkdir()
    for retained_versions in (1, 2, 3):
        unused = VersionedTable(spark, tmp_path).unused_folders(retained_versions)
        assert {Path(folder).name for folder in unused} == set(
            folders[:-retained_versions]
        )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path).read()


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = Path(create_scratch_folder(spark, "trial").removeprefix("file:"))
    assert folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_local_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5"):
        materialize_local(spark.range(6), 5)
