"""Discover the built-in queries and their reference SQL.

A query is a function named ``<name>_query`` that takes a session and a data directory. Queries with
an exact result have a ``<name>.sql`` file next to their module. The file is a straightforward
DuckDB implementation, not optimized for scale, that the tests compare with the Spark result.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

RATING_PACKAGES = (
    "reelrank.plans",
    "reelrank.jobs",
    "reelrank.mining",
    "reelrank.learning",
)
_QUERY_SUFFIX = "_query"


def find_queries(packages: Iterable[str] = RATING_PACKAGES) -> dict[str, Query]:
    """Return all queries in ``packages``, keyed by name."""
    queries = {}
    for package in packages:
        package_paths = importlib.import_module(package).__path__
        for module_info in pkgutil.walk_packages(package_paths, f"{package}."):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.endswith(_QUERY_SUFFIX) and not name.startswith("_"):
                    queries[name.removesuffix(_QUERY_SUFFIX)] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none because its result is not exact."""
    path = Path(inspect.getfile(query)).with_name(
        f"{query.__name__.removesuffix(_QUERY_SUFFIX)}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None
