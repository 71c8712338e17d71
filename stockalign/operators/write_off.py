"""Write off ERP stock that is entirely missing from the WMS and therefore not covered by regulation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockalign.functions.labels import first_match, in_lot_mode
from stockalign.functions.quantities import truncate_quantity
from stockalign.operators.allocate import DEPOT_KEY, allocate, withdrawal_demands
from stockalign.operators.compare import ERP_ONLY
from stockalign.operators.regulate import regulate_stock
from stockalign.operators.relational import join_on, alias_columns
from stockalign.operators.repairs import lot_typo_candidates
from stockalign.schemas import STOCK_KEY
from stockalign.scratch import materialize
from stockalign.settings import DEFAULT_SETTINGS, NO_LOT, Settings

WRITE_OFF = "WRITE_OFF"


def compute_residual_write_offs(
    comparison: DataFrame, erp_lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate withdrawals to the lines of ERP-only keys, assuming zero WMS stock, and assign each an ``outcome``.

    A key is excluded from write-off if its stock may exist in the WMS under another key: ``REGRADED`` if
    the WMS has its SKU and lot in another category, ``TYPO`` if it has an unmatched lot at edit distance
    1, and ``LOTLESS`` if it has the SKU and category without a lot. All other lines are ``WRITE_OFF``.
    """
    materialized = materialize(comparison)
    erp_only_keys = materialized.filter(col("status") == ERP_ONLY)
    wms_keys = materialized.filter(col("status") != ERP_ONLY)
    allocations = allocate(
        withdrawal_demands(regulate_stock(erp_only_keys, erp_lines, settings)),
        erp_lines,
    )

    exclusions = {
        "REGRADED": wms_keys.select("sku", "lot").distinct(),
        "TYPO": lot_typo_candidates(materialized).select(*STOCK_KEY),
        "LOTLESS": wms_keys.filter(in_lot_mode(NO_LOT)).select("sku", "category"),
    }
    for reason, excluded_keys in exclusions.items():
        allocations = join_on(
            allocations,
            excluded_keys.withColumn(reason, lit(True)),
            excluded_keys.columns,
            "left",
        )
    outcome = first_match([(col(reason), reason) for reason in exclusions], WRITE_OFF)
    return allocations.select(
        *DEPOT_KEY,
        "line_rank",
        "sku_erp",
        "take",
        *alias_columns(units=truncate_quantity("take"), outcome=outcome),
    )
