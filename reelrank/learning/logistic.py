"""Logistic regression fitted with MLlib and applied as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    floor,
    lit,
    log,
    posexplode,
    try_divide,
    zeroifnull,
)

from reelrank.operators.ranking import exclusive_running_sum
from reelrank.storage.scratch import checkpoint_with_metrics

_ROC_BINS = 100_000


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one weight per feature."""

    intercept: float
    weights: tuple[float, ...]

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, features, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def log_odds(probability: Column) -> Column:
    """Convert a probability to log-odds (the logit function)."""
    return log(probability / (1 - probability))


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    successes: Column,
    trials: Column,
    regularisation: float = 1e-4,
) -> LogisticModel:
    """Fit on per-row binomial counts. Return an intercept-only model if either class is absent."""
    examples, class_counts = checkpoint_with_metrics(
        df.select(
            array(*features).alias("features"),
            successes.alias("yes"),
            (trials - successes).alias("no"),
        ),
        yes=zeroifnull(F.sum("yes")),
        no=zeroifnull(F.sum("no")),
    )
    if not (class_counts["yes"] and class_counts["no"]):
        return LogisticModel(
            math.log((class_counts["yes"] + 1) / (class_counts["no"] + 1)),
            (0.0,) * len(features),
        )
    weighted = (
        examples.select(
            "features", posexplode(array("no", "yes")).alias("label", "weight")
        )
        .filter(col("weight") > 0)
        .withColumn("features", array_to_vector(col("features")))
    )
    model = LogisticRegression(
        weightCol="weight", regParam=regularisation, tol=1e-4
    ).fit(weighted)
    return LogisticModel(model.intercept, tuple(model.coefficients.toArray().tolist()))


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> float | None:
    """Compute the ROC AUC, or return None if either class is absent.

    Probabilities are bucketed into a fixed number of narrow bins; rows in a bin count as ties.
    """
    bins = df.groupBy(floor(col(probability_col) * _ROC_BINS).alias("bin")).agg(
        count_if(label_col).alias("yes"),
        count_if(~col(label_col)).cast("double").alias("no"),
    )
    concordance = bins.withColumn(
        "wins", col("yes") * (exclusive_running_sum("no", "bin") + col("no") / 2)
    )
    return concordance.agg(
        try_divide(F.sum("wins"), F.sum("yes") * F.sum("no"))
    ).first()[0]
