"""Test streaming jobs against batch results, including restarts and replayed micro-batches."""

from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.plans.profile.facts import rating_facts
from reelrank.plans.profile.genres import genre_distribution
from reelrank.plans.recall.backfill import hourly_hot_backfill
from reelrank.plans.recall.quality import quality_candidates
from reelrank.session import overriding
from reelrank.sources.tables import read_table
from reelrank.storage import saved_table
from reelrank.storage.saved_table import VersionedTable
from reelrank.streaming import event_log
from reelrank.streaming.facts import LiveFacts, LiveGenreDistribution
from reelrank.streaming.feed import read_stream
from reelrank.streaming.health import FeedHealth
from reelrank.streaming.hot_lists import HourlyHotLists, SlidingHotLists
from reelrank.streaming.quality import LiveQualityCandidates, QualityStatusAlerts
from tests.messy_data import FEED_START
from tests.support import collect_multiset, table, collect_tuples

# Split mid-hour so that some windows span both batches.
BOUNDARY_TS = FEED_START + 9 * 3600 + 1500


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def feed(spark, messy_dir):
    return read_table(spark, messy_dir, "rating_feed")


@pytest.fixture(scope="module")
def movies(spark, messy_dir):
    return read_table(spark, messy_dir, "movies")


@pytest.fixture(scope="module")
def history(spark, messy_dir):
    return read_table(spark, messy_dir, "ratings")


@pytest.fixture
def run(spark, tmp_path):
    """Return a runner that writes each batch and processes it with a new job instance.

    The batch's commit log entry is deleted after each run to simulate a crash between the last
    write and the commit, so the next job instance replays that batch.
    """

    def run_batches(job_factory, *batches):
        for batch_id, batch_df in enumerate(batches):
            batch_df.write.parquet(str(tmp_path / "inbox"), mode="append")
            job = job_factory(tmp_path / "job")
            job.catch_up(read_stream(spark, tmp_path / "inbox", job.input_table))
            for commit_file in Path(job.folder, "progress", "commits").glob(
                f"*{batch_id}*"
            ):
                commit_file.unlink()
        return job.result()

    return run_batches


def with_redelivery(feed):
    """Return two batches, where the second redelivers every event in the first."""
    return feed.filter(feed.received_ts < BOUNDARY_TS), feed


def out_of_order(feed):
    """Return two overlapping batches that each span the feed's whole time range."""
    return feed.filter("event_id % 3 > 0"), feed.filter("event_id % 3 < 2")


def filter_on_time_events(feed):
    return feed.distinct().filter("received_ts - ts BETWEEN 0 AND 7200")


def test_hourly_lists_match_backfill_of_on_time_events(run, feed, movies):
    actual_df = run(partial(HourlyHotLists, movies), *with_redelivery(feed))
    assert collect_multiset(actual_df) == collect_multiset(
        hourly_hot_backfill(filter_on_time_events(feed), movies)
    )


def test_sliding_lists_match_four_shifted_backfills(run, feed, movies):
    expected = Counter()
    for offset in (0, 900, 1800, 2700):
        shifted_df = filter_on_time_events(feed).withColumn("ts", col("ts") - offset)
        backfill_df = hourly_hot_backfill(shifted_df, movies)
        expected += collect_multiset(
            backfill_df.withColumn("hour_start", col("hour_start") + offset)
        )
    assert (
        collect_multiset(run(partial(SlidingHotLists, movies), *with_redelivery(feed)))
        == expected
    )


def test_feed_health_counts_deliveries_and_events(run, feed, movies):
    known_movie_ids = {row.movie_id for row in movies.collect()}
    deliveries_by_hour = defaultdict(list)
    first_df, second_df = out_of_order(feed)
    for row in first_df.union(second_df).collect():
        deliveries_by_hour[row.received_ts // 3600 * 3600].append(row)
    expected = []
    for hour, deliveries in sorted(deliveries_by_hour.items()):
        events = set(deliveries)
        delays = [
            event.received_ts - event.ts for event in events if event.ts is not None
        ]
        late_count = sum(delay > 7200 for delay in delays)
        early_count = sum(delay < 0 for delay in delays)
        unknown_count = sum(event.movie_id not in known_movie_ids for event in events)
        counts = (
            len(deliveries),
            len(events),
            late_count,
            early_count,
            len(events) - len(delays),
            unknown_count,
        )
        expected.append((hour, *counts, max(delays, default=None)))
    assert (
        sorted(collect_tuples(run(partial(FeedHealth, movies), first_df, second_df)))
        == expected
    )


def test_facts_are_appended_exactly_once_for_out_of_order_events(run, feed, movies):
    actual_df = run(partial(LiveFacts, movies), *out_of_order(feed))
    assert collect_multiset(actual_df.drop("event_id")) == collect_multiset(
        rating_facts(feed.distinct(), movies)
    )


def test_genre_distribution_counts_each_file_once(run, history, movies):
    batches = history.filter("user_id < 20"), history.filter("user_id >= 20")
    actual_df = run(partial(LiveGenreDistribution, movies), *batches)
    assert collect_multiset(actual_df) == collect_multiset(
        genre_distribution(history, movies)
    )


def test_live_quality_candidates_need_history_only_on_first_run(
    run, history, feed, movies
):
    histories = iter([history, history.limit(0)])
    actual_df = run(
        lambda job_dir: LiveQualityCandidates(next(histories), movies, job_dir),
        *out_of_order(feed),
    )
    all_ratings_df = history.unionByName(feed.distinct().select(*history.columns))
    assert collect_multiset(actual_df) == collect_multiset(
        quality_candidates(all_ratings_df, movies)
    )


def test_live_quality_candidates_bootstrap_from_history(
    spark, history, movies, tmp_path
):
    (tmp_path / "inbox").mkdir()
    job = LiveQualityCandidates(history, movies, tmp_path / "job")
    job.catch_up(read_stream(spark, tmp_path / "inbox", job.input_table))
    assert collect_multiset(job.result()) == collect_multiset(
        quality_candidates(history, movies)
    )


@pytest.mark.parametrize("batches", [with_redelivery, out_of_order])
def test_status_alerts_match_sequential_event_processing(
    run, history, feed, movies, batches
):
    known_movie_ids = {row.movie_id for row in movies.collect()}
    rated_rows = history.dropna(subset="rating").collect()
    total_counts = Counter(row.movie_id for row in rated_rows)
    bad_counts = Counter(row.movie_id for row in rated_rows if row.rating <= 1)
    expected = []
    for event in (
        feed.distinct()
        .dropna(subset="rating")
        .sort("received_ts", "event_id")
        .collect()
    ):
        movie_id = event.movie_id
        was_blocked = 20 * bad_counts[movie_id] > total_counts[movie_id]
        total_counts[movie_id] += 1
        bad_counts[movie_id] += event.rating <= 1
        if (
            movie_id in known_movie_ids
            and (20 * bad_counts[movie_id] > total_counts[movie_id]) != was_blocked
        ):
            state = (not was_blocked, total_counts[movie_id], bad_counts[movie_id])
            expected.append((event.event_id, movie_id, event.received_ts, *state))
    actual_df = run(partial(QualityStatusAlerts, history, movies), *batches(feed))
    assert expected and collect_multiset(actual_df) == Counter(expected)


def test_replayed_batch_emits_no_spurious_alerts(spark, run, movies):
    history_df = table(spark, "ratings", [(1, 2, 4.0, 0)] * 19)
    at_threshold_df = table(
        spark, "rating_feed", [(1, 1, 2, 0.5, FEED_START, FEED_START)]
    )
    empty_df = at_threshold_df.limit(0)
    assert run(
        partial(QualityStatusAlerts, history_df, movies),
        empty_df,
        at_threshold_df,
        empty_df,
    ).isEmpty()


def test_running_job_publishes_open_hourly_window(spark, feed, movies, tmp_path):
    partial_hour_df = feed.filter(feed.received_ts < FEED_START + 1800)
    partial_hour_df.write.parquet(str(tmp_path / "inbox"))
    job = HourlyHotLists(movies, tmp_path / "job")
    query = job.start(
        read_stream(spark, tmp_path / "inbox", job.input_table), "1 second"
    )
    try:
        query.processAllAvailable()
        assert job.result().agg(F.max("hour_start")).first()[0] == FEED_START
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job_type", [HourlyHotLists, SlidingHotLists, QualityStatusAlerts]
)
def test_unordered_backlog_result_is_independent_of_batch_size(
    spark, history, feed, movies, tmp_path, monkeypatch, job_type
):
    monkeypatch.setattr(event_log, "MAX_BATCH_PARTS", 6)
    feed.repartition(4).write.parquet(str(tmp_path / "inbox"))
    inputs = (history, movies) if job_type is QualityStatusAlerts else (movies,)
    results = []
    for max_batch_bytes, last_batch_id in ((1 << 30, 0), (1, 3)):
        job = job_type(*inputs, tmp_path / str(max_batch_bytes))
        job.catch_up(
            read_stream(spark, tmp_path / "inbox", job.input_table, max_batch_bytes)
        )
        assert (
            VersionedTable(spark, f"{job.folder}/published").last_batch("stream")
            == last_batch_id
        )
        results.append(collect_multiset(job.result()))
    assert results[0] and results[0] == results[1]


def test_parts_and_checkpoint_files_stay_bounded_over_many_batches(
    spark, no_broadcast, movies, tmp_path, monkeypatch
):
    monkeypatch.setattr(event_log, "MAX_BATCH_PARTS", 4)
    monkeypatch.setattr(saved_table, "KEPT_VERSIONS", 2)
    events = [
        (event_id, 1, 2, 4.0, FEED_START, FEED_START + event_id)
        for event_id in range(50)
    ]
    feed = table(spark, "rating_feed", events)
    feed.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "inbox"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint_files_before = set(checkpoint_dir.rglob("part-*"))

    job = LiveFacts(movies, tmp_path / "job")
    job.catch_up(
        read_stream(spark, tmp_path / "inbox", job.input_table, max_batch_bytes=1)
    )
    published_table = VersionedTable(spark, tmp_path / "job" / "published")
    assert (
        published_table.last_batch("stream") == 49 and len(published_table.parts()) <= 5
    )
    assert len(list(Path(published_table.path, "data").iterdir())) <= 10
    assert set(checkpoint_dir.rglob("part-*")) <= checkpoint_files_before
    assert collect_multiset(job.result().drop("event_id")) == collect_multiset(
        rating_facts(feed, movies)
    )
