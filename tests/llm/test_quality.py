"""Test the quality classifier against held-out labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.additive_model import BoostingSettings, fit_additive_model
from reelrank.llm.quality import drop_low_quality, score_quality, train_quality_model
from reelrank.llm.queries import quality_scores_query
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import (
    assert_passed_through,
    random_text,
    texts,
    with_clashing_columns,
)
from tests.support import collect_multiset, sample_dir, table, collect_tuples

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. Even IDs are clean; odd IDs are deliberately corrupted."""
    rng = Random(0)

    def generate_text(doc_id: int) -> str:
        clean = random_text(rng, rng.randint(20, 200))
        corrupted = [
            clean.upper().replace(" ", "!! "),
            clean[:9] * 50,
            clean.replace(" ", " | "),
        ]
        return rng.choice(corrupted) if doc_id % 2 else clean

    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    edge_case_labels = [(0, 1), (2, None), (None, 0), (10**6, 0)]
    documents = texts(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(400)])
    return documents, table(spark, LABELS_SCHEMA, labels + edge_case_labels)


def test_text_features_match_hand_computed_values():
    null_features, actual = extract_text_features(pa.array([None, "Go go GO now!!"]))
    expected = {
        "upper_case_share": 3 / 14,
        "exclamation_share": 2 / 14,
        "words": 4,
        "mean_word_bytes": 9 / 4,
        "top_word_share": 3 / 4,
        "distinct_word_share": 2 / 4,
        "distinct_pair_share": 2 / 3,
    }
    assert {name: actual[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not null_features.any()


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] > 0.2) != (features[:, 3] > -0.2)

    def fit_and_evaluate(num_pairs: int) -> tuple:
        model = fit_additive_model(
            features[:3000], 1.0 * labels[:3000], BoostingSettings(pairs=num_pairs)
        )
        is_correct = (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        return is_correct.mean(), [term for term in model.tables if len(term) == 2]

    (additive_accuracy, _), (pairwise_accuracy, terms) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert additive_accuracy < 0.7 and pairwise_accuracy > 0.95 and terms == [(1, 3)]


def test_drops_unlabelled_corrupted_text_and_keeps_clean_text(labelled):
    documents, labels = labelled
    model = train_quality_model(documents, labels, max_labelled=120)
    retained_ids = {row.doc_id for row in drop_low_quality(documents, model).collect()}
    assert len(retained_ids ^ set(range(0, 400, 2))) <= 0.01 * 400
    retrained = train_quality_model(
        documents.union(documents).repartition(3), labels, max_labelled=120
    )
    assert collect_multiset(score_quality(documents, retrained)) == collect_multiset(
        score_quality(documents, model)
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    documents, labels = (
        read_corpus_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scores_df = quality_scores_query(spark, sample_dir("sf0.01")).cache()
    held_out = scores_df.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    documents.write.parquet(str(tmp_path / "documents.parquet"))
    flip_labels_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flip_labels_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_multiset(
        quality_scores_query(spark, str(tmp_path))
    ) == collect_multiset(scores_df)


def test_handles_edge_case_rows_and_column_name_collisions(spark, labelled):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, random_text(Random(1), 100)),
        (3, "la " * 200_000),
    ]
    documents = with_clashing_columns(texts(spark, rows))
    model = train_quality_model(*map(with_clashing_columns, labelled))
    scores = dict(collect_tuples(score_quality(documents, model), "doc_id", "score"))
    assert 0 <= scores[1] == scores[2] <= 1 and scores[3] < 0.5 < scores[None]
    assert_passed_through(score_quality(documents, model), "score")
    assert_passed_through(drop_low_quality(documents, model))
    assert score_quality(documents.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("condition", "low", "high"), [("false", 0.5, 0.5), ("quality = 1", 0.9, 1)]
)
def test_empty_or_single_class_labels_give_constant_model(
    labelled, condition, low, high
):
    documents, labels = labelled
    scores_df = score_quality(
        documents, train_quality_model(documents, labels.where(condition))
    )
    assert scores_df.toPandas().score.between(low, high).all()
