"""Tests that corpus queries recover from the loss of all shuffle output, as happens after executor loss."""

from __future__ import annotations

import pytest

from stockalign.llm import queries
from tests.support import to_multiset

SHUFFLE_QUERIES = [
    queries.embedding_duplicates,
    queries.url_verdicts,
    queries.near_duplicate_documents,
    queries.personal_data_spans,
    queries.packing_plan,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_result_is_unchanged_after_shuffle_recomputation(spark, small_dir, query):
    result_df = query(spark, small_dir)
    expected = to_multiset(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and to_multiset(result_df) == expected
