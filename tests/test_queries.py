"""Tests for the built-in queries on regular, deliberately corrupted and empty tables."""

from __future__ import annotations

import pytest

from stockalign.queries.catalog import QUERIES
from stockalign.queries.definitions import list_sql_queries
from tests.support import to_multiset, get_selected_test_params

DATA_DIR_FIXTURES = ["small_dir", "odd_dir", "empty_dir"]
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(list_sql_queries()))


@pytest.fixture(scope="module")
def results(request, spark, pool):
    """Submit the selected queries to the pool and return their futures, keyed by (query, folder)."""

    def run_query(query, data_dir):
        return QUERIES[query](spark, data_dir).toArrow()

    return {
        (case["query"], case["folder"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["folder"])
        )
        for case in get_selected_test_params(request)
    }


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_definition_returns_only_totals_for_empty_tables(
    results, query, folder
):
    grand_totals = {
        "approx_stock_cardinalities": [(None, None, 0, 0, 0, 0)],
        "approx_gap_quantiles": [(None, 0, None, None, None)],
    }
    assert to_multiset(results[query, folder].result()) == to_multiset(
        grand_totals.get(query, [])
    )
