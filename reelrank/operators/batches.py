"""Helpers for running NumPy over a partition's Arrow batches where SQL has no fast equivalent."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import reelrank

Batches = Iterator[pa.RecordBatch]


def register_pickle_by_value() -> None:
    """Serialize this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(reelrank)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``, shipping its code to the executors."""
    register_pickle_by_value()
    return df.mapInArrow(kernel, schema)


def rebatch(batches: Batches, batch_size: int) -> Batches:
    """Yield batches of ``batch_size`` rows; only a partition's last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an array column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def flatten_with_row_indices(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array column, returning the row index and value of each element."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` finite scores, highest first."""
    k = min(k, scores.shape[1])
    col_indices = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
    row_indices = np.repeat(np.arange(len(scores)), k)
    col_indices = col_indices[
        np.lexsort((col_indices, -scores[row_indices, col_indices], row_indices))
    ]
    is_finite = np.isfinite(scores[row_indices, col_indices])
    return row_indices[is_finite], col_indices[is_finite]
