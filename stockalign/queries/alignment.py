"""Queries for the stages of an alignment run. Each runs its upstream dependencies and returns the stored output."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockalign.plans.alignment import ALL_STAGES, STAGES
from stockalign.plans.stock import Stock
from stockalign.queries.common import Data, load_stock, create_alignment_run, report
from stockalign.settings import load_settings

PREPARED_TABLES = (*STAGES["extraction"], *STAGES["preprocessing"])

RULES_AND_FLAGS_PATH = str(Path(__file__).with_name("rules_and_flags.toml"))


def _run_and_read_last_output(
    spark: SparkSession, data: Data, *outputs: str
) -> DataFrame:
    run = create_alignment_run(spark, data)
    run.produce(outputs)
    return run.read(outputs[-1])


@report
def erp_extraction(spark: SparkSession, data: Data) -> DataFrame:
    """Extract ERP stock per position, with normalized codes and each item's type and WMS code."""
    return _run_and_read_last_output(spark, data, "erp_extraction")


@report
def wms_extraction(spark: SparkSession, data: Data) -> DataFrame:
    """Extract our on-hand WMS stock, aggregated per site and with normalized codes."""
    return _run_and_read_last_output(spark, data, "wms_extraction")


@report
def erp_preprocessing(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ERP lines, flagging those in depot 400 and those whose lot is a depot-150 purchase order."""
    return _run_and_read_last_output(spark, data, "erp_extraction", "erp_preprocessing")


@report
def wms_preprocessing(spark: SparkSession, data: Data) -> DataFrame:
    """Return the WMS rows with their quality codes mapped to ERP categories."""
    return _run_and_read_last_output(spark, data, "wms_extraction", "wms_preprocessing")


@report
def stock_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile WMS stock against ERP stock per depot and compute the gap."""
    return _run_and_read_last_output(
        spark, data, *PREPARED_TABLES, "stock_reconciliation"
    )


@report
def erp_residuals(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ERP lines with no WMS match on SKU, lot and category."""
    return _run_and_read_last_output(spark, data, *PREPARED_TABLES, "erp_residuals")


@report
def stock_regulation(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the quantity to withdraw from each depot to reduce ERP stock to the WMS level."""
    return _run_and_read_last_output(spark, data, *PREPARED_TABLES, "stock_regulation")


@report
def erp_update_file(spark: SparkSession, data: Data) -> DataFrame:
    """Write the withdrawals to a single CSV file for the ERP update interface and read it back."""
    return _run_and_read_last_output(
        spark, data, *PREPARED_TABLES, "stock_regulation", "erp_update_file"
    )


@report
def default_run(spark: SparkSession, data: Data) -> DataFrame:
    """Run extraction, preprocessing and comparison, and return a control total for each of their six tables."""
    run = create_alignment_run(spark, data)
    run.run()
    return run.control_totals()


@report
def stock_alignment_run(spark: SparkSession, data: Data) -> DataFrame:
    """Run all stages through the update file, and summarize stock, residuals and withdrawals per depot."""
    run = create_alignment_run(spark, data)
    run.run(ALL_STAGES)
    return run.summary()


@report
def configured_alignment_run(
    spark: SparkSession, data: Data, settings_file: str = RULES_AND_FLAGS_PATH
) -> DataFrame:
    """Run all stages with a settings file (default: category rules and flags) and summarize by depot and category."""
    stock = load_stock(spark, data)
    run = create_alignment_run(
        spark, Stock(stock.sources, load_settings(settings_file, base=stock.settings))
    )
    run.run(ALL_STAGES)
    return run.summary(by=["depot", "category"])
