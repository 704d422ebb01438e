"""Run a ready-made corpus query on a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from reelrank.queries import find_queries
from reelrank.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    queries = find_queries(["reelrank.llm"])
    parser = ArgumentParser(prog="python -m reelrank.llm", description=__doc__)
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("--data", required=True, metavar="FOLDER")
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="must not exist yet"
    )
    args = parser.parse_args(argv)
    queries[args.query](build_session(args.query), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
