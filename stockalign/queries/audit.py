"""Views for manually auditing a reconciliation, and variants of its matching rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators import audit, extract
from stockalign.operators.classify import categorize_erp
from stockalign.operators.reconcile import find_residuals
from stockalign.plans.audit import RunAudit, summarize_reports
from stockalign.plans.stock import Stock
from stockalign.queries.alignment import PREPARED_TABLES
from stockalign.queries.common import Data, load_stock, create_alignment_run, report
from stockalign.schemas import HOLDING_KEY
from stockalign.settings import NO_LOT, WITH_LOT, Flow


def _create_run_audit(spark: SparkSession, data: Data) -> RunAudit:
    run = create_alignment_run(spark, data)
    run.produce([*PREPARED_TABLES, "stock_reconciliation"])
    return RunAudit(spark, run.folder, run.settings)


@report
def audit_match_detail(spark: SparkSession, data: Data) -> DataFrame:
    """Join each unaggregated WMS row to the ERP stock per depot, with nulls for unmatched rows."""
    stock = load_stock(spark, data)
    return audit.match_detail(
        stock.wms_rows, stock.erp_lines, stock.settings.regulated_depots
    )


@report
def audit_depot_nonzero(
    spark: SparkSession, data: Data, depot: str = "400"
) -> DataFrame:
    """Return lot-tracked WMS rows that involve the given depot or have no ERP match."""
    stock = load_stock(spark, data)
    detail_df = audit.match_detail(
        stock.wms_rows, stock.erp_lines, stock.settings.regulated_depots
    )
    return audit.filter_by_depot(detail_df, depot)


@report
def audit_erp_only_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Return ERP stock per depot for keys with no matching WMS row."""
    stock = load_stock(spark, data)
    return audit.erp_only_keys(
        stock.wms_stock, stock.erp_lines, stock.settings.regulated_depots
    )


@report
def lots_missing_in_wms(spark: SparkSession, data: Data) -> DataFrame:
    """Find ERP lots that do not appear anywhere in the WMS, excluding returns."""
    stock = load_stock(spark, data)
    return audit.lots_missing_in_wms(stock.erp_lines, stock.wms_stock)


@report
def trace_lot(spark: SparkSession, data: Data, lot: str = "INIT-0001") -> DataFrame:
    """Trace a lot through a run's output tables. Defaults to the initial load's lot."""
    return _create_run_audit(spark, data).trace_lot(lot)


@report
def trace_sku(spark: SparkSession, data: Data, sku: str = "W00000000") -> DataFrame:
    """Trace a SKU through a run's output tables. Defaults to the catch-all SKU."""
    return _create_run_audit(spark, data).trace_sku(sku)


@report
def stored_run_audit(
    spark: SparkSession, data: Data, activity: str = "OTH"
) -> DataFrame:
    """Run an alignment for another stock owner and return each audit view's size, tracing the worst lot and SKU."""
    stock = load_stock(spark, data)
    run = create_alignment_run(
        spark, Stock(stock.sources, replace(stock.settings, activity=activity))
    )
    run.run()
    run_audit = RunAudit(spark, run.folder, run.settings)
    return summarize_reports(run_audit.reports(*run_audit.worst_lot()))


@report
def residuals_ignoring_category(spark: SparkSession, data: Data) -> DataFrame:
    """Find residuals without category in the join key, excluding stock that the WMS only categorizes differently."""
    stock = load_stock(spark, data)
    return find_residuals(
        stock.erp_lines,
        stock.wms_stock,
        [Flow(WITH_LOT, ("sku", "lot")), Flow(NO_LOT, ("sku",))],
    )


@report
def erp_category_rules(spark: SparkSession, data: Data) -> DataFrame:
    """Categorize ERP lines by depot and location instead of by location alone."""
    stock = load_stock(spark, data)
    return categorize_erp(
        stock.located_erp_lines,
        stock.settings.category_rules,
        stock.settings.unmapped_category,
    )


@report
def ordered_wms_extract(
    spark: SparkSession,
    data: Data,
    sort_keys: tuple[str, ...] = ("activity", *HOLDING_KEY),
) -> DataFrame:
    """Return the raw WMS extract, including sites, as a sorted stock listing with line numbers."""
    stock = load_stock(spark, data)
    holdings = extract.sum_holdings(
        extract.filter_on_hand(stock.sources.read("wms_unit"), stock.settings),
        "activity",
    )
    return extract.add_line_numbers(holdings, sort_keys).drop("activity")
