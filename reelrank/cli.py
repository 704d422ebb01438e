"""Recommendation candidates and rating-log analytics on Apache Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from itertools import product
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from reelrank.functions.calendar import UTC
from reelrank.jobs import ingest, upserts
from reelrank.jobs.exploration import run_exploration
from reelrank.jobs.recall_rules import run_recall_rules
from reelrank.plans.profile.analyst_sql import run_sql
from reelrank.plans.profile.popularity import REPORT_PERIOD
from reelrank.plans.recall.settings import RuleSettings
from reelrank.queries import find_queries
from reelrank.session import build_session
from reelrank.sources.csv_files import read_csv, write_csv
from reelrank.sources.layouts import TABLE_LAYOUTS
from reelrank.sources.raw_lines import read_lines
from reelrank.sources.tables import read_ratings_and_movies, read_table, write_table
from reelrank.storage.saved_table import VersionedTable
from reelrank.streaming.facts import LiveFacts, LiveGenreDistribution
from reelrank.streaming.feed import read_stream
from reelrank.streaming.health import FeedHealth
from reelrank.streaming.hot_lists import HourlyHotLists, SlidingHotLists
from reelrank.streaming.quality import LiveQualityCandidates, QualityStatusAlerts

LOADERS = {
    "ratings": ingest.load_ratings,
    "movies": ingest.load_movies,
    "tags": ingest.load_tags,
}
MERGERS = {
    "current-ratings": upserts.update_current_ratings,
    "catalogue": upserts.update_catalogue,
    "daily-totals": upserts.update_daily_totals,
}
# Maps each streaming job name to its class and static input tables.
STREAM_JOBS = {
    "hourly-hot": (HourlyHotLists, ["movies"]),
    "sliding-hot": (SlidingHotLists, ["movies"]),
    "feed-health": (FeedHealth, ["movies"]),
    "facts": (LiveFacts, ["movies"]),
    "genres": (LiveGenreDistribution, ["movies"]),
    "quality-list": (LiveQualityCandidates, ["ratings", "movies"]),
    "quality-flips": (QualityStatusAlerts, ["ratings", "movies"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    args.run(args)


def _run_recall(args: Namespace) -> None:
    """Build the weekly, quality and hot lists from ratings.csv and movies.csv."""
    hour = (
        args.hour if args.hour.tzinfo else args.hour.replace(tzinfo=ZoneInfo(args.zone))
    )
    hour_start = int(hour.timestamp())
    options = {
        "rules": _rule_settings_from_args(args),
        "zone": args.zone,
        "multi_line": args.multi_line,
    }
    report = run_recall_rules(
        build_session(), args.input, args.output, hour_start, **options
    )
    _output_result(report.lists.orderBy("place", "list_name"))


def _run_explore(args: Namespace) -> None:
    """Build the stage tables and chart tables from the three CSV files."""
    dirs = args.input, args.stages, args.output
    options = {"period": tuple(args.period), "resume": args.resume, "zone": args.zone}
    result = run_exploration(
        build_session(), *dirs, multi_line=args.multi_line, **options
    )
    _output_result(result.charts())


def _run_import(args: Namespace) -> None:
    """Convert the three CSV files to the Parquet tables that queries read."""
    for name, layout in TABLE_LAYOUTS.items():
        write_table(
            read_csv(build_session(), args.input, layout, args.multi_line),
            args.data,
            name,
        )


def _run_export(args: Namespace) -> None:
    """Export the ratings, catalogue and tags as CSV files."""
    for name, layout in TABLE_LAYOUTS.items():
        write_csv(read_table(build_session(), args.data, name), args.output, layout)


def _run_load(args: Namespace) -> None:
    """Load new files from a raw CSV dump, quarantining invalid lines."""
    _output_result(
        LOADERS[args.kind](read_lines(build_session(), args.input), args.output)
    )


def _run_merge(args: Namespace) -> None:
    """Merge the rating feed or catalogue edits into a saved table."""
    _output_result(MERGERS[args.table](build_session(), args.data, args.output))


def _run_stream(args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    spark = build_session()
    job_cls, static_tables = STREAM_JOBS[args.job]
    job = job_cls(
        *[read_table(spark, args.data, name) for name in static_tables], args.output
    )
    stream = read_stream(spark, args.inbox, job.input_table)
    if args.every:
        job.start(stream, args.every).awaitTermination()
    else:
        job.catch_up(stream)
        _output_result(job.result())


def _query(args: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    _output_result(find_queries()[args.name](build_session(), args.data), args.save)


def _run_sql(args: Namespace) -> None:
    """Run SQL over the views rated_movies, rating_facts, weekly_top and quality_candidates."""
    inputs = read_ratings_and_movies(build_session(), args.data)
    _output_result(
        run_sql(*inputs, args.text, rules=_rule_settings_from_args(args)), args.save
    )


def _show_table(args: Namespace) -> None:
    """Print the first rows of a saved table."""
    _output_result(VersionedTable(build_session(), args.table).read())


def _list_unused_dirs(args: Namespace) -> None:
    """List a table's unused directories from earlier runs, which can be deleted."""
    for path in VersionedTable(build_session(), args.table).unused_folders(args.keep):
        print(path)


def _list_queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(find_queries().items()):
        print(f"{name:28} {query.__doc__}")


def _rule_settings_from_args(args: Namespace) -> RuleSettings:
    return RuleSettings(
        *[getattr(args, setting.name) for setting in fields(RuleSettings)]
    )


def _output_result(result: DataFrame, path: str | None = None) -> None:
    if path:
        result = VersionedTable(result.sparkSession, path).replace(result).read()
    result.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *dir_flags: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for flag in dir_flags:
            command_parser.add_argument(flag, required=True, metavar="FOLDER")
        return command_parser

    recall_parser = add_command("recall", _run_recall, "--input", "--output")
    recall_parser.add_argument(
        "--hour",
        required=True,
        type=datetime.fromisoformat,
        help="such as 2015-03-31T09:00",
    )
    explore_parser = add_command(
        "explore", _run_explore, "--input", "--stages", "--output"
    )
    explore_parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        default=REPORT_PERIOD,
        metavar="DATE",
    )
    explore_parser.add_argument(
        "--resume", action="store_true", help="keep the finished stages"
    )
    for zone_parser in (recall_parser, explore_parser):
        zone_parser.add_argument(
            "--zone", default=UTC, help="the time zone of dates and hours"
        )

    for input_parser in (
        recall_parser,
        explore_parser,
        add_command("import", _run_import, "--input", "--data"),
    ):
        input_parser.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks inside quoted text",
        )
    add_command("export", _run_export, "--data", "--output")
    add_command("load", _run_load, "--input", "--output").add_argument(
        "kind", choices=LOADERS
    )
    add_command("merge", _run_merge, "--data", "--output").add_argument(
        "table", choices=MERGERS
    )
    stream_parser = add_command("stream", _run_stream, "--data", "--inbox", "--output")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query_parser = add_command("query", _query, "--data")
    query_parser.add_argument("name", choices=sorted(find_queries()), metavar="NAME")
    sql_parser = add_command("sql", _run_sql, "--data")
    sql_parser.add_argument("text")
    for output_parser in (query_parser, sql_parser):
        output_parser.add_argument(
            "--save", metavar="FOLDER", help="save the result as a table"
        )

    for rules_parser, setting in product(
        (recall_parser, sql_parser), fields(RuleSettings)
    ):
        rules_parser.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=type(setting.default),
            default=setting.default,
            help=f"{setting.metadata['meaning']} (%(default)s)",
        )

    unused_dirs_parser = add_command("unused", _list_unused_dirs)
    unused_dirs_parser.add_argument("table", metavar="FOLDER")
    unused_dirs_parser.add_argument(
        "--keep", type=int, default=1, help="the number of versions still read"
    )
    add_command("show", _show_table).add_argument("table", metavar="FOLDER")
    add_command("list", _list_queries)
    return parser
