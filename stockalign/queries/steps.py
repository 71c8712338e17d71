"""Intermediate results that a run computes but does not write, for inspecting individual pipeline steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators import allocate, extract, reconcile
from stockalign.queries.common import Data, load_stock, report
from stockalign.schemas import STOCK_KEY
from stockalign.settings import NO_LOT, WITH_LOT


def _reconcile_lot_mode(spark: SparkSession, data: Data, lot_mode: str) -> DataFrame:
    stock = load_stock(spark, data)
    flows = [flow for flow in stock.settings.flows if flow.lot_mode == lot_mode]
    return reconcile.reconcile(
        stock.wms_rows, stock.erp_lines, stock.settings.reconciled_depots, flows
    )


@report
def item_lookup(spark: SparkSession, data: Data) -> DataFrame:
    """Return the WMS alias and type pairs that the extract assigns to each item, with occurrence counts."""
    stock = load_stock(spark, data)
    return extract.item_lookup(
        stock.sources.read("erp_alias"), stock.sources.read("erp_item"), stock.settings
    )


@report
def extract_erp_stock(spark: SparkSession, data: Data) -> DataFrame:
    """Extract ERP stock per position, item type and WMS alias, before cleaning."""
    return load_stock(spark, data).erp_extract


@report
def extract_purchase_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the raw purchase orders for depot 150."""
    return load_stock(spark, data).purchase_orders


@report
def extract_wms_stock(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the configured owner's on-hand WMS stock, aggregated per site, before cleaning."""
    return load_stock(spark, data).wms_extract


@report
def pivot_depots(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ERP side of the reconciliation: stock per key and item type, pivoted by depot."""
    stock = load_stock(spark, data)
    depots = stock.settings.reconciled_depots
    erp_lines = reconcile.filter_by_depots(stock.erp_lines, depots)
    return reconcile.pivot_depots(erp_lines, depots, [*STOCK_KEY, "item_type"])


@report
def reconcile_with_lot(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile lot-tracked WMS rows individually, without aggregating them."""
    return _reconcile_lot_mode(spark, data, WITH_LOT)


@report
def reconcile_no_lot(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile lotless stock, aggregated per SKU and category."""
    return _reconcile_lot_mode(spark, data, NO_LOT)


@report
def unpivot_withdrawals(spark: SparkSession, data: Data) -> DataFrame:
    """Unpivot regulation withdrawals into one demand per key and depot, as input for allocation."""
    return allocate.withdrawal_demands(load_stock(spark, data).regulation)


@report
def update_records(spark: SparkSession, data: Data) -> DataFrame:
    """Build the update file records without writing the file."""
    stock = load_stock(spark, data).with_erp_pinned()
    return allocate.update_records(
        stock.regulation, stock.erp_lines, stock.settings.record_constants
    )
