"""The two-way stock comparison, gap reports and suggested corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators import gaps, repairs
from stockalign.queries.common import Data, load_stock, report


@report
def stock_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Compare ERP and WMS stock in both directions, with one row per key so quantities can be summed safely."""
    return load_stock(spark, data).comparison


@report
def unmatched_key_diagnosis(spark: SparkSession, data: Data) -> DataFrame:
    """For each key found in only one system, report how closely the other system matches it."""
    stock = load_stock(spark, data)
    return gaps.diagnose_unmatched(
        stock.comparison, stock.erp_lines, stock.settings.regulated_depots
    )


@report
def gap_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate record accuracy, surplus and shortage by category and lot mode, with all subtotals."""
    return gaps.gap_rollup(load_stock(spark, data).comparison)


@report
def top_gap_skus(spark: SparkSession, data: Data, count: int = 100) -> DataFrame:
    """Return the SKUs with the largest gaps per category, each with its worst lot."""
    return gaps.top_gap_skus(load_stock(spark, data).comparison, count)


@report
def gap_pareto_classes(spark: SparkSession, data: Data) -> DataFrame:
    """Rank all keys with a gap and assign ABC classes to prioritize recounts."""
    return gaps.pareto_classes(load_stock(spark, data).comparison)


@report
def gap_cause_split(spark: SparkSession, data: Data) -> DataFrame:
    """Split each SKU's gap into category mismatch, lot mismatch and net shortage or surplus."""
    return gaps.split_gap_causes(load_stock(spark, data).comparison)


@report
def recount_sample(spark: SparkSession, data: Data, seed: int = 0) -> DataFrame:
    """Draw a reproducible, stratified random sample of keys for a physical recount, with sampling weights."""
    return gaps.recount_sample(load_stock(spark, data).comparison, seed)


@report
def quality_mapping_suggestions(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest an ERP category for each unmapped quality code, inferred from the gaps."""
    stock = load_stock(spark, data)
    return gaps.suggest_quality_mappings(
        stock.wms_stock, stock.comparison, stock.settings.unmapped_category
    )


@report
def reclassification_moves(spark: SparkSession, data: Data) -> DataFrame:
    """Propose ERP transfers between a SKU's lots and categories that offset surpluses against shortages."""
    return repairs.reclassification_moves(load_stock(spark, data).comparison)


@report
def lotless_fallback_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Compare unmatched lots with the other system's lotless stock for the same SKU and category."""
    return repairs.apply_lotless_fallback(load_stock(spark, data).comparison)


@report
def lot_typo_candidates(spark: SparkSession, data: Data) -> DataFrame:
    """Find likely typos by fuzzy matching each ERP-only lot to the closest WMS-only lot."""
    return repairs.lot_typo_candidates(load_stock(spark, data).comparison)
