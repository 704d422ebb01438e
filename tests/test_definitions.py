"""Test that every exact query returns the same result as its reference SQL."""

import pytest

from reelrank.queries import get_reference_sql, find_queries
from tests.support import assert_matches_sql, sample_dir

QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_messy_data_without_broadcast(
    spark, messy_dir, no_broadcast, name
):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, messy_dir),
        messy_dir,
        get_reference_sql(QUERIES_WITH_SQL[name]),
    )
