"""Tests for the error bounds of approximate aggregations and for reproducible sampling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from stockalign import ParquetSources, Stock
from stockalign.functions.text import PLACEHOLDERS
from stockalign.operators.gaps import recount_sample
from stockalign.operators.sketches import estimate_frequent_codes
from stockalign.queries import estimates
from stockalign.settings import QUALITY_CATEGORIES
from tests.support import to_multiset


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def clean_units(spark, data_dir):
    """Yield the cleaned (site, category, sku, lot) of each on-hand WMS unit."""
    for unit in ParquetSources(spark, data_dir).read("wms_unit").toArrow().to_pylist():
        if unit["activity"] == "ACT" and unit["stock_type"] in ("020", "200"):
            site, quality, sku, lot = (
                str(unit[name]).strip() for name in ("site", "quality", "sku", "lot")
            )
            yield site, QUALITY_CATEGORIES.get(quality, "UNMAPPED"), sku, (
                None if lot in PLACEHOLDERS else lot
            )


def test_cardinalities_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for site, category, sku, lot in clean_units(spark, data_dir):
        for group in product([site, None], [category, None]):
            groups[group].append((sku, lot))
    rows = estimates.approx_stock_cardinalities(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*group, len(units)) for group, units in groups.items()
    )
    for site, category, _, *estimated in rows:
        units = groups[site, category]
        pairs = {(sku, lot) for sku, lot in units if lot is not None}
        exact = [
            len({sku for sku, _ in units}),
            len({lot for _, lot in pairs}),
            len(pairs),
        ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def assert_frequent_codes(estimates_df, units):
    exact_counts = Counter(
        code
        for unit in units
        for code in zip(("sku", "lot"), unit)
        if code[1] is not None
    )
    estimated_counts = {
        (field, code): count for field, code, count in estimates_df.collect()
    }
    assert estimated_counts.keys() >= {
        code for code, count in exact_counts.items() if count >= 0.01 * len(units)
    }
    for code, count in estimated_counts.items():
        assert (
            exact_counts[code] >= 0.005 * len(units) >= abs(count - exact_counts[code])
        )


def test_wms_heavy_hitters_are_within_error_bounds(spark, data_dir):
    units = [unit[2:] for unit in clean_units(spark, data_dir)]
    assert_frequent_codes(estimates.approx_heavy_codes(spark, data_dir), units)


def test_finds_code_at_frequency_threshold_in_high_cardinality_data(spark):
    bucket = col("id") % 1000
    sku = (
        when(bucket < 10, "at")
        .when(bucket < 14, "below")
        .otherwise(col("id").cast("string"))
    )
    units_df = spark.range(100_000, numPartitions=16).select(
        sku.alias("sku"), when(bucket < 500, sku).alias("lot")
    )
    assert_frequent_codes(estimate_frequent_codes(units_df), units_df.collect())


def test_sample_depends_on_seed_but_not_row_order(spark, small_dir):
    comparison_df = Stock(ParquetSources(spark, small_dir)).comparison
    sample = to_multiset(recount_sample(comparison_df, seed=1))
    assert sample == to_multiset(
        recount_sample(comparison_df.repartition(3, "gap"), seed=1)
    )
    assert sample != to_multiset(recount_sample(comparison_df, seed=2))
