"""Data quality checks on the sources, and the impact of their defects on a reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators import data_quality
from stockalign.operators.compare import compare
from stockalign.plans.screening import StockQuarantine
from stockalign.queries.common import Data, load_stock, report
from stockalign.scratch import new_scratch_path


@report
def source_column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile nulls, distinct values, padding and placeholders in every column of the five stock sources."""
    read = load_stock(spark, data).sources.read
    table_names = ("erp_location", "erp_alias", "erp_item", "erp_po", "wms_unit")
    return data_quality.profile_columns({name: read(name) for name in table_names})


@report
def stock_row_quarantine(spark: SparkSession, data: Data) -> DataFrame:
    """Quarantine source stock rows that would distort a reconciliation and return them with the reason."""
    stock = load_stock(spark, data)
    job = StockQuarantine(
        stock.sources, new_scratch_path(spark, "quarantine"), stock.settings
    )
    job.run()
    return job.quarantine.read()


@report
def extract_fanout_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Find items whose stock in the ERP extract is inflated by join fan-out from duplicate alias or master rows."""
    stock = load_stock(spark, data)
    read = stock.sources.read
    return data_quality.find_extract_fanout(
        read("erp_location"), read("erp_alias"), read("erp_item"), stock.settings
    )


@report
def repeated_comparison_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate keys in the reconciliation, with their reported and actual gaps."""
    stock = load_stock(spark, data).with_both_pinned()
    comparison_df = compare(
        stock.wms_stock, stock.erp_lines, stock.settings.reconciled_depots
    )
    return data_quality.find_duplicate_comparisons(stock.reconciliation, comparison_df)


@report
def code_spelling_variants(spark: SparkSession, data: Data) -> DataFrame:
    """Find SKU and lot codes that differ from another only in case, punctuation or the letter O versus zero."""
    stock = load_stock(spark, data)
    return data_quality.find_spelling_variants(stock.erp_lines, stock.wms_rows)


@report
def unmapped_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Find unmapped quality codes and depot-location pairs, with the affected stock."""
    stock = load_stock(spark, data)
    return data_quality.unmapped_codes(
        stock.located_erp_lines, stock.wms_rows, stock.settings
    )


@report
def erp_stock_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Account for every ERP line as reconciled, residual or missing from both outputs."""
    stock = load_stock(spark, data)
    return data_quality.stock_coverage(
        stock.erp_lines, stock.wms_stock, stock.settings.reconciled_depots
    )


@report
def purchase_order_stock(spark: SparkSession, data: Data) -> DataFrame:
    """Locate the stock of each depot 150 purchase order and report whether the order flag can detect it."""
    stock = load_stock(spark, data)
    return data_quality.purchase_order_stock(
        stock.purchase_orders,
        stock.erp_lines,
        stock.wms_stock,
        stock.settings.order_depot,
    )
