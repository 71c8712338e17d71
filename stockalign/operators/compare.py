"""Two-way comparison with exactly one row per key in either system, so that its measures are additive.

Each system is aggregated per key, then the partial totals are unioned and summed. This shuffles each side
once, needs no join, reduces hot keys before the shuffle, and lets a change be applied as another partial total.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stockalign.functions.quantities import total
from stockalign.operators.reconcile import filter_by_depots
from stockalign.operators.relational import alias_columns, union_all
from stockalign.schemas import STOCK_KEY, LONG, QUANTITY, TEXT, columns

BALANCED = "BALANCED"
SURPLUS = "SURPLUS"
SHORTAGE = "SHORTAGE"
ERP_ONLY = "ERP_ONLY"
WMS_ONLY = "WMS_ONLY"
STATUSES = (BALANCED, SURPLUS, SHORTAGE, ERP_ONLY, WMS_ONLY)

TOTALS_SCHEMA = columns(
    *STOCK_KEY, qty_wms=QUANTITY, qty_erp=QUANTITY, wms_rows=LONG, erp_rows=LONG
)
COMPARISON_SCHEMA = columns(
    *STOCK_KEY, qty_wms=QUANTITY, qty_erp=QUANTITY, gap=QUANTITY, status=TEXT
)


def aggregate_wms_totals(
    wms_rows: DataFrame, keys: Sequence[str] = STOCK_KEY
) -> DataFrame:
    """Aggregate the WMS quantity and row count per key."""
    return wms_rows.groupBy(*keys).agg(
        *alias_columns(qty_wms=F.sum("qty_wms"), wms_rows=count("*"))
    )


def aggregate_erp_totals(
    erp_lines: DataFrame,
    depots: Sequence[str],
    keys: Sequence[str] = STOCK_KEY,
    sign: int = 1,
) -> DataFrame:
    """Aggregate the ERP quantity and line count per key in the given depots; ``sign=-1`` retracts the lines."""
    agg_exprs = alias_columns(
        qty_erp=F.sum("qty_erp") * sign, erp_rows=count("*") * sign
    )
    return filter_by_depots(erp_lines, depots).groupBy(*keys).agg(*agg_exprs)


def combine_totals(
    partial_totals: Iterable[DataFrame], keys: Sequence[str] = STOCK_KEY
) -> DataFrame:
    """Sum partial totals into each system's quantity and row count per key."""
    agg_exprs = [
        total(name).alias(name)
        for name in ("qty_wms", "qty_erp", "wms_rows", "erp_rows")
    ]
    return union_all(partial_totals).groupBy(*keys).agg(*agg_exprs)


def with_status(totals: DataFrame) -> DataFrame:
    """Replace the row counts with ``gap`` and ``status``, dropping keys absent from both systems."""
    in_wms = col("wms_rows") > 0
    in_erp = col("erp_rows") > 0
    gap = col("qty_wms") - col("qty_erp")
    status = (
        when(~in_wms, ERP_ONLY)
        .when(~in_erp, WMS_ONLY)
        .when(gap < 0, SURPLUS)
        .when(gap > 0, SHORTAGE)
        .otherwise(BALANCED)
    )
    comparison = totals.filter(in_wms | in_erp).withColumns(
        {"gap": gap, "status": status}
    )
    return comparison.drop("wms_rows", "erp_rows")


def compare(
    wms_rows: DataFrame,
    erp_lines: DataFrame,
    depots: Sequence[str],
    keys: Sequence[str] = STOCK_KEY,
) -> DataFrame:
    """Return both systems' quantities, the gap (WMS minus ERP) and one of ``STATUSES`` for each key."""
    return with_status(
        combine_totals(
            [
                aggregate_wms_totals(wms_rows, keys),
                aggregate_erp_totals(erp_lines, depots, keys),
            ],
            keys,
        )
    )


def filter_discrepancies(comparison: DataFrame) -> DataFrame:
    """Return the keys with a non-zero gap."""
    return comparison.filter(col("gap") != 0)


def filter_unmatched(comparison: DataFrame) -> DataFrame:
    """Return the keys present in only one system."""
    return comparison.filter(col("status").isin(ERP_ONLY, WMS_ONLY))
