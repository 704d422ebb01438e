"""Predict the probability that a user rates a movie badly, as a personalised quality filter.

A logistic regression is fitted on user and movie rating history. Each training example's own
ratings are excluded from its features to prevent target leakage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, zeroifnull

from reelrank.functions.scores import damped_mean, is_bad
from reelrank.learning.logistic import (
    LogisticModel,
    area_under_roc,
    fit_logistic,
    log_odds,
)
from reelrank.learning.splits import hold_out_latest_week
from reelrank.operators.aggregates import (
    repartition_cold_keys,
    quality_count_aggs,
    sum_aggs,
)
from reelrank.operators.joins import join_lookup
from reelrank.sources.tables import read_ratings_and_movies
from reelrank.storage.scratch import checkpoint, checkpoint_with_metrics, materialize

_ENTITY_TYPES = ("user", "movie")
_TOTAL_COLUMNS = ("rating_count", "bad_count", "rating_sum")
# Pseudo-counts that smooth a short history's bad share and mean towards the global averages.
_SHARE_DAMPING = 20
_MEAN_DAMPING = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RatingHistoryStats:
    """Per-user and per-movie training totals, with the global priors used for smoothing."""

    users: DataFrame
    movies: DataFrame
    bad_share: float
    mean: float

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the totals on ``user_id`` and ``movie_id``, filling in zeros for unknown IDs."""
        joined = join_lookup(df, self.users, "user_id", "left")
        joined = join_lookup(joined, self.movies, "movie_id", "left", derived=True)
        return joined.fillna(
            0,
            [
                f"{entity}_{total}"
                for entity in _ENTITY_TYPES
                for total in _TOTAL_COLUMNS
            ],
        )

    def features(self) -> list[Column]:
        """Build the feature expressions from the columns added by :meth:`attach`."""
        features = []
        for entity in _ENTITY_TYPES:
            count_col, bad_col, sum_col = (
                f"{entity}_{total}" for total in _TOTAL_COLUMNS
            )
            features += [
                log_odds(
                    damped_mean(bad_col, count_col, lit(self.bad_share), _SHARE_DAMPING)
                ),
                damped_mean(sum_col, count_col, lit(self.mean), _MEAN_DAMPING),
                1 / sqrt(col(count_col) + 1),
            ]
        return features


@dataclass(frozen=True)
class RiskModel:
    """Rating history statistics and the logistic regression fitted on them."""

    records: RatingHistoryStats
    regression: LogisticModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the probability that ``user_id`` rates ``movie_id`` badly."""
        risk = self.regression.probability(self.records.features())
        return self.records.attach(df).select(*df.columns, risk.alias("risk"))


def fit_risk_model(training: DataFrame) -> RiskModel:
    """Fit the risk model. Training ratings must be non-null."""
    repartitioned = repartition_cold_keys(
        training.select("user_id", "movie_id", "rating"), "user_id", "movie_id"
    )
    pair_totals, global_totals = checkpoint_with_metrics(
        repartitioned.groupBy("user_id", "movie_id").agg(
            *quality_count_aggs(), F.sum("rating").alias("rating_sum")
        ),
        **{total: zeroifnull(F.sum(total)) for total in _TOTAL_COLUMNS},
    )
    users, movies = (
        materialize(
            pair_totals.groupBy(f"{entity}_id")
            .agg(*sum_aggs(*_TOTAL_COLUMNS))
            .withColumnsRenamed(
                {total: f"{entity}_{total}" for total in _TOTAL_COLUMNS}
            )
        )
        for entity in _ENTITY_TYPES
    )
    count, bad_count, rating_sum = (global_totals[total] for total in _TOTAL_COLUMNS)
    stats = RatingHistoryStats(
        users, movies, (bad_count + 1) / (count + 2), rating_sum / max(count, 1)
    )
    leave_one_out = stats.attach(pair_totals).withColumns(
        {
            f"{entity}_{total}": col(f"{entity}_{total}") - col(total)
            for entity in _ENTITY_TYPES
            for total in _TOTAL_COLUMNS
        }
    )
    regression = fit_logistic(
        leave_one_out, stats.features(), col("bad_count"), col("rating_count")
    )
    return RiskModel(stats, regression)


def predict_bad_rating_risk(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Train on all but the latest week, then score that week and log the ROC AUC.

    Returns ``user_id, movie_id, ts, is_bad, risk``.
    """
    training, test = hold_out_latest_week(ratings, movies)
    test_examples = test.select("user_id", "movie_id", "ts", is_bad().alias("is_bad"))
    scored = checkpoint(fit_risk_model(training).score(test_examples))
    log.info(
        "The area under the ROC curve is %s", area_under_roc(scored, "is_bad", "risk")
    )
    return scored


def bad_rating_risk_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's ratings with the predicted probability that each is bad."""
    return predict_bad_rating_risk(*read_ratings_and_movies(spark, data_dir))
