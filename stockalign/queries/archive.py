"""Queries over the archived nightly extracts, tracking stock and gaps over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators import nightly
from stockalign.plans.archive import Backfill, StockHistory
from stockalign.plans.nightly_updates import NightlyUpdates
from stockalign.queries.common import Data, load_archive, load_stock, report
from stockalign.scratch import new_scratch_path


@report
def erp_text_standardization(spark: SparkSession, data: Data) -> DataFrame:
    """Return all archived ERP rows with standardized codes and quantities parsed from text."""
    stock = load_stock(spark, data)
    return nightly.standardize_erp_archive(stock.sources.read("erp_snapshot"))


@report
def wms_text_standardization(spark: SparkSession, data: Data) -> DataFrame:
    """Return all archived WMS rows with standardized codes, categories and quantities parsed from text."""
    stock = load_stock(spark, data)
    return nightly.standardize_wms_archive(
        stock.sources.read("wms_snapshot"), stock.settings
    )


@report
def nightly_extract_checks(spark: SparkSession, data: Data) -> DataFrame:
    """Check for nightly extracts that are missing, unexpectedly small or partly unparseable."""
    return load_archive(spark, data).check()


@report
def reconciliation_backfill(spark: SparkSession, data: Data) -> DataFrame:
    """Backfill the two-way comparison for every archived night, partitioned by date."""
    backfill = Backfill(load_archive(spark, data), new_scratch_path(spark, "backfill"))
    backfill.run()
    return backfill.read()


@report
def nightly_gap_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Count opened, closed, changed and unchanged gaps per night and category."""
    archive = load_archive(spark, data)
    return nightly.count_gap_changes(archive.compare(), archive.nights)


@report
def gap_episodes(spark: SparkSession, data: Data) -> DataFrame:
    """Return the duration of each gap and whether it is still open."""
    archive = load_archive(spark, data)
    return nightly.gap_episodes(archive.compare(), archive.nights)


@report
def confirmed_surplus(spark: SparkSession, data: Data) -> DataFrame:
    """Return surplus that persisted for three consecutive nights, which rules out timing differences."""
    archive = load_archive(spark, data)
    confirmed_df = nightly.filter_confirmed_surplus(archive.compare(), archive.nights)
    return confirmed_df.select(*nightly.SNAPSHOT_KEY, "surplus", "confirmed")


@report
def nightly_alignment_run(spark: SparkSession, data: Data) -> DataFrame:
    """Return the update file records for each night with valid extracts, withdrawing only confirmed surplus."""
    updates = NightlyUpdates(
        load_archive(spark, data), new_scratch_path(spark, "nightly-updates")
    )
    updates.run()
    return updates.read()


@report
def erp_stock_history(spark: SparkSession, data: Data) -> DataFrame:
    """Merge the nightly ERP extracts into a history table with one row per period of unchanged stock (SCD type 2)."""
    stock = load_stock(spark, data)
    history = StockHistory(spark, new_scratch_path(spark, "history"))
    history.catch_up(stock.sources.read("erp_snapshot"))
    return history.read()
