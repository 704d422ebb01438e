"""Random forests trained with MLlib and evaluated as plain SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF_PATTERN = re.compile(r"Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Decision trees as ``CASE`` expressions over feature columns, each predicting 0 or 1."""

    trees: tuple[str, ...]

    def vote_share(self) -> Column:
        """Return the fraction of trees that predict 1."""
        return expr(" + ".join(self.trees)) / len(self.trees)


def train_forest(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    trees: int,
    depth: int,
    seed: int = 0,
) -> Forest:
    """Train a random forest classifier on a non-empty DataFrame with a boolean label."""
    vectors = training_df.select(
        array_to_vector(
            array(*[col(name).cast("double") for name in feature_cols])
        ).alias("x"),
        col(label_col).cast("double").alias("y"),
    )
    classifier = RandomForestClassifier(
        featuresCol="x",
        labelCol="y",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        seed=seed,
    )
    tree_dumps = (
        tree.toDebugString.splitlines()[1:] for tree in classifier.fit(vectors).trees
    )
    return Forest(
        tuple(_subtree_to_sql(iter(lines), feature_cols) for lines in tree_dumps)
    )


def _subtree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Convert the next subtree in MLlib's If / Else / Predict debug string to SQL."""
    line = next(lines)
    if leaf := _LEAF_PATTERN.search(line):
        return str(round(float(leaf[1])))
    feature_index, threshold = _SPLIT_PATTERN.search(line).groups()
    left_sql = _subtree_to_sql(lines, feature_cols)
    next(lines)
    right_sql = _subtree_to_sql(lines, feature_cols)
    return f"CASE WHEN `{feature_cols[int(feature_index)]}` <= {threshold}D THEN {left_sql} ELSE {right_sql} END"
