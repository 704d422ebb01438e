"""Derive table statistics and fingerprints from file metadata, without scanning the files' rows."""

from __future__ import annotations

import logging
import zlib
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from reelrank.session import clone_session

log = logging.getLogger(__name__)


def read_footer_min_max(df: DataFrame, col_name: str) -> tuple[int, int] | None:
    """Read a BIGINT column's min and max from the Parquet footers of the input files of ``df``.

    Filters on ``df`` are not applied, so the bounds are only a hint. Returns None if the files are
    not Parquet or have no statistics for the column.
    """
    files = df.inputFiles()
    if not files or not all(path.endswith(".parquet") for path in files):
        return None
    try:
        # Use the files' own schema, because Spark looks up statistics by column position.
        source_df = _aggregate_pushdown_session(df.sparkSession).read.parquet(*files)
        [(min_value, max_value)] = source_df.agg(
            F.min(col_name), F.max(col_name)
        ).collect()
    except (Py4JJavaError, PySparkException):
        log.info("The files keep no statistics of %s", col_name)
        return None
    return (min_value, max_value) if isinstance(min_value, int) else None


def fingerprint(*tables: DataFrame) -> int:
    """Compute a checksum of the tables' logical plans and input file paths, sizes and mtimes.

    For a table without input files, the rows are hashed in place of file metadata.
    """
    signatures = []
    for df in tables:
        plan = df._jdf.queryExecution().analyzed().canonicalized().toString()
        if files := df.inputFiles():
            file_listing = df.sparkSession.read.format("binaryFile").load(files)
            df = file_listing.select("path", "length", "modificationTime")
        signatures.append(
            (plan, df.agg(F.sum(xxhash64("*").cast("decimal(38)"))).first()[0])
        )
    return zlib.crc32(repr(signatures).encode())


@lru_cache(maxsize=1)
def _aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a session that pushes ``min`` and ``max`` down to Parquet statistics."""
    return clone_session(
        spark,
        {
            "spark.sql.sources.useV1SourceList": "",
            "spark.sql.parquet.aggregatePushdown": "true",
        },
    )
