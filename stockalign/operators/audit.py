"""Views for manually auditing a reconciliation. They preserve row-level detail and unmatched records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from stockalign import schemas
from stockalign.functions.labels import in_lot_mode, lot_mode
from stockalign.operators.reconcile import pivot_depots
from stockalign.operators.relational import join_on, anti_join, union_all
from stockalign.schemas import FLAG_COLUMNS, INT, STOCK_KEY, QUANTITY, stock_column
from stockalign.settings import NO_LOT, WITH_LOT

# Codes that identify customer returns in each system.
RETURN_QUALITY = "RET"
RETURN_CATEGORY = "RETOUR"


def _exclude_lot_tracked_returns(wms_rows: DataFrame) -> DataFrame:
    """Drop lot-tracked returns from the WMS rows, as the ERP books them under a separate category."""
    return wms_rows.filter(in_lot_mode(NO_LOT) | (col("quality") != RETURN_QUALITY))


def match_detail(
    wms_rows: DataFrame, erp_lines: DataFrame, depots: Sequence[str]
) -> DataFrame:
    """Left join each WMS row to its key's ERP stock per item type and depot; unmatched rows get nulls."""
    erp_stock = pivot_depots(erp_lines, depots, [*STOCK_KEY, "item_type"])
    return join_on(
        _exclude_lot_tracked_returns(wms_rows), erp_stock, STOCK_KEY, "left"
    ).select(
        lot_mode(),
        "sku",
        "lot",
        "quality",
        "category",
        "qty_wms",
        "item_type",
        *map(stock_column, depots),
    )


def filter_by_depot(detail: DataFrame, depot: str) -> DataFrame:
    """Return the lot-tracked rows of ``match_detail`` that have stock in the depot or no ERP match."""
    return detail.filter(
        in_lot_mode(WITH_LOT) & ~col(stock_column(depot)).eqNullSafe(0)
    ).drop("lot_mode")


def erp_only_keys(
    wms_rows: DataFrame, erp_lines: DataFrame, depots: Sequence[str]
) -> DataFrame:
    """Return ERP stock per item type and depot for the keys missing from ``match_detail``."""
    unmatched = anti_join(
        pivot_depots(erp_lines, depots, [*STOCK_KEY, "item_type"]),
        _exclude_lot_tracked_returns(wms_rows),
        STOCK_KEY,
    )
    return unmatched.select(lot_mode(), *unmatched.columns)


def lots_missing_in_wms(erp_lines: DataFrame, wms_rows: DataFrame) -> DataFrame:
    """Find ERP lots not present in the WMS under any SKU, excluding returns. A null lot counts as a lot."""
    lot_occurrences = union_all(
        [
            erp_lines.filter(col("category") != RETURN_CATEGORY).select(
                "lot", lit(False).alias("in_wms")
            ),
            wms_rows.filter(col("quality") != RETURN_QUALITY).select(
                "lot", lit(True).alias("in_wms")
            ),
        ]
    )
    return (
        lot_occurrences.groupBy("lot")
        .agg(bool_or("in_wms").alias("in_wms"))
        .filter("NOT in_wms")
        .select("lot")
    )


def trace_lot(
    lot: str,
    erp_lines: DataFrame,
    wms_rows: DataFrame,
    reconciliation: DataFrame,
    depots: Sequence[str],
) -> DataFrame:
    """Return a lot's rows from both systems, the reconciliation and the ERP-only keys, labelled by ``source``."""
    return _union_trace_views(
        _build_trace_views(
            col("lot") == lot, erp_lines, wms_rows, reconciliation, depots
        ),
        depots,
    )


def trace_sku(
    sku: str,
    erp_lines: DataFrame,
    wms_rows: DataFrame,
    reconciliation: DataFrame,
    depots: Sequence[str],
) -> DataFrame:
    """Trace a SKU as ``trace_lot`` does a lot, reporting ERP-only keys without a lot as a separate source."""
    views = _build_trace_views(
        col("sku") == sku, erp_lines, wms_rows, reconciliation, depots
    )
    source = col("source")
    source_label = when(
        (source == "erp_only") & in_lot_mode(NO_LOT), "erp_only_lotless"
    ).otherwise(source)
    return _union_trace_views(views, depots).withColumn("source", source_label)


def _build_trace_views(
    predicate: Column,
    erp_lines: DataFrame,
    wms_rows: DataFrame,
    reconciliation: DataFrame,
    depots: Sequence[str],
) -> dict[str, DataFrame]:
    erp = erp_lines.filter(predicate)
    wms = wms_rows.filter(predicate)
    return {
        "erp": erp,
        "wms": wms,
        "reconciliation": reconciliation.filter(predicate),
        "erp_only": erp_only_keys(wms, erp, depots),
    }


def _union_trace_views(
    views: Mapping[str, DataFrame], depots: Sequence[str]
) -> DataFrame:
    schema = schemas.columns(
        *(
            "source",
            "sku",
            "sku_erp",
            "lot",
            "depot",
            "category",
            "item_type",
            "quality",
        ),
        **dict.fromkeys(["qty_erp", "qty_wms"], QUANTITY),
        **dict.fromkeys(FLAG_COLUMNS, INT),
        **dict.fromkeys([*map(stock_column, depots), "stock_total", "gap"], QUANTITY),
    )
    labelled_views = (
        df.withColumn("source", lit(source)) for source, df in views.items()
    )
    return schemas.conform_to_schema(union_all(labelled_views), schema)
