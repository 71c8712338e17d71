"""Regulation steps from surplus to update file, and what-if scenarios under alternative rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators import scenarios
from stockalign.operators.allocate import DEPOT_KEY, allocate, withdrawal_demands
from stockalign.operators.reconcile import reconcile
from stockalign.operators.regulate import regulate_legacy, with_balance_after
from stockalign.plans.stock import Stock
from stockalign.queries.common import Data, load_stock, report
from stockalign.schemas import STOCK_KEY, WITHDRAWAL_PREFIX


def _run_legacy_regulation(stock: Stock) -> DataFrame:
    stock.settings.reject("the legacy arithmetic", "needs_flags")
    unaggregated_df = reconcile(
        stock.wms_rows,
        stock.erp_lines,
        stock.settings.regulated_depots,
        stock.settings.flows,
    )
    return regulate_legacy(unaggregated_df, stock.settings.regulation_rules)


@report
def reconciliation_by_key(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile all four depots with WMS stock aggregated per key, as required for regulation."""
    return load_stock(spark, data).key_reconciliation


@report
def withdrawal_allocation(spark: SparkSession, data: Data) -> DataFrame:
    """Allocate each depot's withdrawal across its ERP lines, largest first, without exceeding any line's stock."""
    stock = load_stock(spark, data).with_erp_pinned()
    allocations_df = allocate(withdrawal_demands(stock.regulation), stock.erp_lines)
    return allocations_df.select(
        *DEPOT_KEY, "line_rank", "sku_erp", "qty_erp", "demand", "take"
    )


@report
def post_regulation_balance(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ERP stock and gap that will remain after the withdrawals are posted."""
    balances_df = with_balance_after(load_stock(spark, data).regulation)
    output_columns = (
        *STOCK_KEY,
        "item_type",
        "qty_wms",
        "stock_total",
        "withdraw_total",
        "stock_after",
        "gap_after",
    )
    return balances_df.select(
        [name for name in output_columns if name in balances_df.columns]
    )


@report
def regulation_as_coded(spark: SparkSession, data: Data) -> DataFrame:
    """Return withdrawals from the legacy calculation, whose sign is inverted relative to the documented rule."""
    legacy_df = _run_legacy_regulation(load_stock(spark, data))
    withdrawal_columns = [
        name for name in legacy_df.columns if name.startswith(WITHDRAWAL_PREFIX)
    ]
    return legacy_df.select(
        "sku", "lot", "quality", "item_type", "category", "gap", *withdrawal_columns
    )


@report
def legacy_update_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Compare the units exported by the legacy and documented calculations, per key and depot."""
    stock = load_stock(spark, data).with_both_pinned()
    return scenarios.compare_with_legacy(
        _run_legacy_regulation(stock), stock.regulation, stock.erp_lines
    )


@report
def regulation_by_flags(spark: SparkSession, data: Data) -> DataFrame:
    """Run regulation with depots selected by the preprocessing flags instead of the item type.

    Keys with stock in the flagged depot withdraw from it first, and purchase order lots withdraw from
    the order depot before depot 100. There is one row per key, so items with any type, or none, are covered.
    """
    stock = load_stock(spark, data)
    return Stock(
        stock.sources, replace(stock.settings, regulate_by_flags=True)
    ).regulation


@report
def depot_priority_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Compare withdrawals per depot when prioritizing depot 100 versus depot 150."""
    stock = load_stock(spark, data).with_erp_pinned()
    rules = stock.settings.regulation_rules
    rule_sets = {
        f"{depot}_FIRST": scenarios.prioritize_depot(rules, depot)
        for depot in ("100", "150")
    }
    return scenarios.compare_rule_sets(
        stock.key_reconciliation, stock.erp_lines, rule_sets
    )


@report
def surplus_breakdown(spark: SparkSession, data: Data) -> DataFrame:
    """Break down each key's ERP surplus into the amount the update file removes and the remainder by reason."""
    stock = load_stock(spark, data).with_both_pinned()
    rules = stock.settings.regulation_rules
    return scenarios.compute_surplus_breakdown(
        stock.comparison, stock.regulation, stock.erp_lines, rules
    )


@report
def regulation_convergence(
    spark: SparkSession, data: Data, limit: int = 5
) -> DataFrame:
    """Return each key's withdrawals when regulation is rerun on the corrected stock until convergence."""
    stock = load_stock(spark, data)
    stock.settings.reject("repeated regulation", "needs_flags")
    return scenarios.regulate_until_converged(
        stock.wms_stock,
        stock.erp_lines,
        stock.settings.regulated_depots,
        stock.settings.regulation_rules,
        limit,
    )
