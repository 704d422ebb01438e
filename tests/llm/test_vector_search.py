"""Test the ball-tree search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from reelrank.llm.ball_tree import TreeSearch
from reelrank.llm.vector_search import top_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import table, collect_tuples

DOUBLE_VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
INTEGER_VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"


@pytest.mark.parametrize("part_components", [1 << 19, 160])
def test_top_k_matches_brute_force_with_many_ties(spark, part_components):
    points = np.random.default_rng(0).integers(-4, 5, size=(900, 4))
    points[::3] = [4, 4, 4, 4]
    points[20] = 0
    vectors = table(spark, INTEGER_VECTORS_SCHEMA, enumerate(points.tolist()))
    result = top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 7, True, part_components
    )
    expected = []
    for query_id in range(0, 900, 20):
        scores = points @ points[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(collect_tuples(result)) == expected


def test_bounds_prune_clusters_and_shared_score_thresholds_prune_more():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(32, 8)), 256, axis=0) + rng.normal(
        0, 0.05, (8192, 8)
    )
    queries = rng.normal(size=(50, 8))
    scores = queries @ points.T
    baseline_search = TreeSearch(points, queries, np.full(50, -np.inf), 5)
    _, matches, _ = baseline_search.run(np.arange(8192))
    assert (matches.reshape(50, 5) == np.argsort(-scores)[:, :5]).all()
    thresholded_search = TreeSearch(points, queries, 1.5 * scores.max(axis=1), 5)
    assert not len(thresholded_search.run(np.arange(8192))[0])
    assert thresholded_search.scored < baseline_search.scored < 0.8 * scores.size


def test_integers_beyond_double_precision_are_ranked_exactly():
    points = np.array([[2**40, 1], [2**40, 3], [2**40, 2]])
    queries = np.array([[2**20, 1]])
    _, matches, scores = TreeSearch(points, queries, np.array([-np.inf]), 2).run(
        np.arange(3)
    )
    assert matches.tolist() == [1, 2] and scores.tolist() == [2**60 + 3, 2**60 + 2]
    with pytest.raises(OverflowError):
        TreeSearch(points, points, np.zeros(3), 2)


def test_handles_edge_cases_and_column_name_collisions(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [(5, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [0.5]), (7, [])]
    vectors = with_clashing_columns(
        table(spark, DOUBLE_VECTORS_SCHEMA, invalid_rows + valid_rows)
    )
    result = top_inner_products(vectors.filter("vec_id <= 5"), vectors)
    assert sorted(collect_tuples(result)) == [
        (5, 1, 5, 5.0),
        (5, 2, 5, 5.0),
        (5, 3, 6, 0.5),
        (5, 4, 7, 0.0),
    ]
    assert top_inner_products(vectors.limit(0), vectors).collect() == []
    assert top_inner_products(vectors, vectors.limit(0)).collect() == []
