"""Test that the backtest counts hits during ranking, without an extra join."""

import numpy as np

from reelrank.learning import pool_ranking
from reelrank.learning.pool_ranking import RULE_ORDER_MODEL, CandidatePool, PoolSnapshot
from tests.support import table, collect_tuples


def test_counts_hits_without_joining_rankings_to_users(spark, monkeypatch, capsys):
    pool = CandidatePool(
        np.array([7, 5, 6]), *np.ones((3, 3)), ["Saga"], np.ones((1, 3))
    )
    users = table(
        spark,
        "user_id LONG, mix ARRAY<DOUBLE>, bad_share DOUBLE, seen ARRAY<LONG>, liked ARRAY<LONG>",
        [
            (1, [1.0], 0.1, [], [5, 6]),
            (2, [1.0], 0.1, [7], [7, 6]),
            (3, [1.0], 0.1, [], None),
        ],
    )
    monkeypatch.setattr(
        pool_ranking, "snapshots", lambda *_: [PoolSnapshot(pool, users)] * 3
    )
    monkeypatch.setattr(PoolSnapshot, "fit", lambda *_: RULE_ORDER_MODEL)
    result = pool_ranking.backtest_pool_ranking(None, None, k=2)
    assert sorted(collect_tuples(result)) == [("learned", 3, 2), ("rules", 3, 2)]
    result.explain()
    assert "Join" not in capsys.readouterr().out
