"""SparkSession helpers. Library functions accept any session; the CLI builds its own."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULTS | dict(settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which operators use to size their own partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, leaving ``spark`` unchanged."""
    cloned = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned.conf.getAll.items():
        # A builder that reused a running session may have left static configs, which cannot be set.
        with suppress(AnalysisException):
            cloned.conf.set(key, value)
    for key, value in settings.items():
        cloned.conf.set(key, value)
    return cloned


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
