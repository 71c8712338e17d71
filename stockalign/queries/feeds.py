"""Batch jobs that process the ERP and WMS change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators.extract import item_lookup
from stockalign.operators.feeds import (
    clean_movements,
    compute_in_flight_stock,
    split_by_time,
)
from stockalign.operators.roll_forward import compute_change_deltas, roll_gaps_forward
from stockalign.plans.incremental import IncrementalReconciliation
from stockalign.plans.mirrors import ErpMirror, WmsMirror
from stockalign.queries.common import Data, load_stock, report
from stockalign.scratch import new_scratch_path


@report
def erp_change_merge(spark: SparkSession, data: Data, batches: int = 2) -> DataFrame:
    """Merge ERP inserts, updates and deletes into a mirror table and return the resulting positions."""
    read = load_stock(spark, data).sources.read
    mirror = ErpMirror(spark, new_scratch_path(spark, "erp-mirror"))
    mirror.create(read("erp_location"))
    for changes_df in split_by_time(read("erp_change"), "changed_at", batches):
        mirror.merge(changes_df)
    return mirror.positions()


@report
def wms_movement_merge(spark: SparkSession, data: Data, batches: int = 2) -> DataFrame:
    """Apply each WMS movement to a mirror table exactly once and return the resulting balances."""
    stock = load_stock(spark, data)
    read = stock.sources.read
    mirror = WmsMirror(spark, new_scratch_path(spark, "wms-mirror"), stock.settings)
    mirror.create(read("wms_unit"))
    for movements_df in split_by_time(read("wms_movement"), "logged_at", batches):
        mirror.merge(movements_df)
    return mirror.balances()


@report
def incremental_reconciliation(
    spark: SparkSession, data: Data, batches: int = 2
) -> DataFrame:
    """Apply both feeds to the stored reconciliation, refreshing only the SKUs affected by each batch."""
    stock = load_stock(spark, data)
    job = IncrementalReconciliation(
        stock.sources, new_scratch_path(spark, "incremental"), stock.settings
    )
    job.create()
    change_batches = split_by_time(
        stock.sources.read("erp_change"), "changed_at", batches
    )
    movement_batches = split_by_time(
        stock.sources.read("wms_movement"), "logged_at", batches
    )
    for batch_id, feed_dfs in enumerate(zip(change_batches, movement_batches), start=1):
        job.refresh(batch_id, *feed_dfs)
    return job.read()


@report
def in_flight_quantities(spark: SparkSession, data: Data) -> DataFrame:
    """Return stock that has moved in the WMS but is not yet posted in the ERP, as of each midnight."""
    stock = load_stock(spark, data)
    read = stock.sources.read
    return compute_in_flight_stock(
        read("wms_movement"), read("erp_change"), stock.settings
    )


@report
def gap_roll_forward(spark: SparkSession, data: Data) -> DataFrame:
    """Roll each key's opening gap forward to its closing gap, split into unposted, misposted and manual changes."""
    stock = load_stock(spark, data)
    read = stock.sources.read
    settings = stock.settings
    return roll_gaps_forward(
        stock.comparison,
        clean_movements(read("wms_movement"), settings),
        compute_change_deltas(read("erp_change"), read("erp_location")),
        item_lookup(read("erp_alias"), read("erp_item"), settings),
        settings,
    )
