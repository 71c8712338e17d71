"""Approximate queries with known error bounds, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.functions.text import clean_text
from stockalign.operators import sketches
from stockalign.operators.classify import categorize_wms
from stockalign.operators.extract import filter_on_hand
from stockalign.operators.standardize import standardize_wms
from stockalign.plans.screening import ResidualBloomFilter
from stockalign.queries.common import Data, load_stock, report
from stockalign.scratch import new_scratch_path


def _load_wms_units(spark: SparkSession, data: Data) -> DataFrame:
    stock = load_stock(spark, data)
    units_df = filter_on_hand(stock.sources.read("wms_unit"), stock.settings)
    return categorize_wms(
        standardize_wms(units_df, keep=[clean_text("site").alias("site")]),
        stock.settings,
    )


@report
def approx_stock_cardinalities(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate distinct counts of SKUs, lots and SKU-lot pairs per WMS site and category, with subtotals."""
    return sketches.estimate_cardinalities(_load_wms_units(spark, data))


@report
def approx_gap_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate gap size quantiles per category, to help set tolerances."""
    return sketches.estimate_gap_quantiles(load_stock(spark, data).comparison)


@report
def approx_heavy_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Find heavy hitters: catch-all SKUs and lots that account for at least 1% of WMS units and can mask real gaps."""
    return sketches.estimate_frequent_codes(_load_wms_units(spark, data))


@report
def approx_residual_screen(spark: SparkSession, data: Data) -> DataFrame:
    """Find residuals using a stored Bloom filter of WMS keys. May miss a few, but never returns a non-residual."""
    stock = load_stock(spark, data)
    bloom_filter = ResidualBloomFilter(spark, new_scratch_path(spark, "screen"))
    bloom_filter.summarize(stock.wms_stock)
    return bloom_filter.screen(stock.erp_lines)
