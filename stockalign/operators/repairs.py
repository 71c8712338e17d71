"""Proposed corrections that close gaps without writing stock off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from stockalign.functions.labels import in_lot_mode
from stockalign.functions.quantities import total
from stockalign.operators.compare import (
    ERP_ONLY,
    WMS_ONLY,
    filter_discrepancies,
    filter_unmatched,
)
from stockalign.operators.near_matches import find_one_edit_pairs
from stockalign.operators.ordering import with_running_totals
from stockalign.operators.relational import alias_columns
from stockalign.schemas import STOCK_KEY
from stockalign.scratch import checkpoint_eagerly
from stockalign.settings import NO_LOT, WITH_LOT


def reclassification_moves(comparison: DataFrame) -> DataFrame:
    """Compute transfers within each SKU from keys with a surplus to keys with a shortage, largest first.

    Running totals map a SKU's surpluses and shortages to two sequences of contiguous intervals. Each
    overlap between a surplus and a shortage interval is a transfer. An overlap always begins at the start
    of one of its intervals, so it is enough to find the opposite side's interval containing each start.
    """
    is_surplus = col("gives")
    amount = col("amount")
    discrepancies = filter_discrepancies(comparison).select(
        *STOCK_KEY, *alias_columns(gives=col("gap") < 0, amount=F.abs("gap"))
    )
    intervals = with_running_totals(
        discrepancies,
        ["sku", "gives"],
        [-amount, "lot", "category"],
        place=lit(1),
        end=amount,
    )
    intervals = checkpoint_eagerly(intervals.withColumn("start", col("end") - amount))

    interval_starts = with_running_totals(
        intervals.select("sku", "start", "gives"),
        group=["sku"],
        order=["start", "gives"],
        from_place=is_surplus.cast("int"),
        to_place=(~is_surplus).cast("int"),
    )
    for side, side_filter in (("from", is_surplus), ("to", ~is_surplus)):
        side_columns = [
            col(name).alias(f"{side}_{name}")
            for name in ("place", "lot", "category", "end")
        ]
        interval_starts = interval_starts.join(
            intervals.filter(side_filter).select("sku", *side_columns),
            ["sku", f"{side}_place"],
        )

    qty = (least("from_end", "to_end") - col("start")).alias("qty")
    moves = interval_starts.select(
        "sku", "from_lot", "from_category", "to_lot", "to_category", qty
    )
    return moves.filter(col("qty") > 0)


def apply_lotless_fallback(comparison: DataFrame) -> DataFrame:
    """Merge unmatched lots into the lotless key of their SKU and category, if it exists in the other system.

    Returns one row per lotless key that receives lots, with the new gap and the amount of the
    original gaps that the merge explains.
    """
    is_lotless = in_lot_mode(NO_LOT)
    status = col("status")
    has_fallback_by_side = {
        side: bool_or(is_lotless & (status != side)).cast("int")
        for side in (ERP_ONLY, WMS_ONLY)
    }

    def sum_merged_lots(amount: Column) -> Column:
        erp_only, wms_only = (
            total(amount, ~is_lotless & (status == side)) * has_fallback
            for side, has_fallback in has_fallback_by_side.items()
        )
        return erp_only + wms_only

    def sum_after_merge(amount: Column) -> Column:
        return total(amount, is_lotless) + sum_merged_lots(amount)

    aggregations = alias_columns(
        merged_lots=sum_merged_lots(lit(1)),
        qty_wms=sum_after_merge(col("qty_wms")),
        qty_erp=sum_after_merge(col("qty_erp")),
        gross_gap=sum_after_merge(F.abs("gap")),
    )
    candidates = comparison.filter(is_lotless | status.isin(ERP_ONLY, WMS_ONLY))
    merged = (
        candidates.groupBy("sku", "category")
        .agg(*aggregations)
        .filter(col("merged_lots") > 0)
    )
    gap = col("qty_wms") - col("qty_erp")
    return merged.withColumns(
        {"gap": gap, "explained": col("gross_gap") - F.abs(gap)}
    ).drop("gross_gap")


def lot_typo_candidates(comparison: DataFrame) -> DataFrame:
    """For each ERP-only lot, find the WMS-only lot at edit distance 1 with the closest quantity."""
    unmatched_lots = filter_unmatched(comparison).filter(in_lot_mode(WITH_LOT))
    unmatched_lots = checkpoint_eagerly(
        unmatched_lots.withColumn("id", monotonically_increasing_id())
    )
    erp_lots, wms_lots = (
        unmatched_lots.filter(col("status") == side) for side in (ERP_ONLY, WMS_ONLY)
    )
    candidates = (
        find_one_edit_pairs(erp_lots, wms_lots, ["sku", "category"], "lot")
        .join(
            erp_lots.select(col("id").alias("left_id"), *STOCK_KEY, "qty_erp"),
            "left_id",
        )
        .join(
            wms_lots.select(
                col("id").alias("right_id"), col("lot").alias("wms_lot"), "qty_wms"
            ),
            "right_id",
        )
    )
    best_match = F.min(
        struct(F.abs(col("qty_wms") - col("qty_erp")), "wms_lot", "qty_wms")
    )
    aggregations = alias_columns(
        candidate_count=count("*"),
        wms_lot=best_match["wms_lot"],
        qty_wms=best_match["qty_wms"],
    )
    return candidates.groupBy(*STOCK_KEY, "qty_erp").agg(*aggregations)
