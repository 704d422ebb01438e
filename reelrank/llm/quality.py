"""Quality classifier: an additive model over text features, trained on labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, struct, xxhash64

from reelrank.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from reelrank.llm.text_features import FEATURES, extract_text_features
from reelrank.operators.batches import register_pickle_by_value

MAX_LABELLED = 50_000
MIN_QUALITY = 0.7


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    boosting: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train on the texts in ``documents`` and the ``doc_id, quality`` (0 or 1) in ``labels``.

    Samples up to ``max_labelled`` documents by a hash of their ids, which bounds the number of
    labels broadcast and feature rows collected to the driver. Null labels and ids are ignored,
    multiple labels for a document are averaged, and duplicate rows count once. With no labels, the
    model scores every text 0.5.
    """
    register_pickle_by_value()

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    targets = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(targets), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .distinct()
        .orderBy(xxhash64("doc_id", "features"))
        .limit(max_labelled)
        .toArrow()
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), boosting)


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column: the probability of label 1, based only on the row's full text.

    Null text is scored as empty, identical texts get identical scores, and other columns pass
    through. Requires no shuffle.
    """
    register_pickle_by_value()

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return documents.withColumn("score", predict_probability("text"))


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows of ``documents`` that score at least ``min_score``, keeping all columns."""
    scored = score_quality(documents.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= min_score).select("row.*")
