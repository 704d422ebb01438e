"""Test cloning an existing Spark session."""

from reelrank.session import build_session, clone_session


def test_clone_session_skips_startup_only_configs(spark):
    parent_session = build_session(
        "reelrank-tests", settings={"spark.task.maxFailures": "4"}
    )
    cloned_session = clone_session(
        parent_session, {"spark.sql.shuffle.partitions": "3"}
    )
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
