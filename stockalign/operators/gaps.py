"""Gap reports for the two-way comparison: magnitude, distribution and likely causes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stockalign.functions.labels import first_match, lot_mode
from stockalign.functions.quantities import total
from stockalign.operators.compare import (
    BALANCED,
    ERP_ONLY,
    WMS_ONLY,
    filter_discrepancies,
    filter_unmatched,
)
from stockalign.operators.ordering import (
    with_running_and_grand_totals,
    with_running_totals,
)
from stockalign.operators.reconcile import sum_wms
from stockalign.operators.relational import join_on, alias_columns, with_subtotals
from stockalign.schemas import STOCK_KEY
from stockalign.scratch import checkpoint_eagerly
from stockalign.session import get_shuffle_partitions

# Maps each cause of an unmatched key to the partial key found in the other system, closest match first.
_PARTIAL_MATCH_KEYS = {
    "OTHER_CATEGORY": ("sku", "lot"),
    "OTHER_LOT": ("sku", "category"),
    "SKU_ONLY": ("sku",),
}


def gap_rollup(comparison: DataFrame) -> DataFrame:
    """Aggregate record accuracy, surplus and shortage by category and lot mode, with all subtotals."""
    gap = col("gap")
    metrics = {
        "key_count": count("*"),
        "exact_keys": count_if(gap == 0),
        "qty_wms": total("qty_wms"),
        "qty_erp": total("qty_erp"),
        "surplus": total(-gap, gap < 0),
        "shortage": total(gap, gap > 0),
    }
    per_sku = comparison.groupBy("category", lot_mode(), "sku").agg(
        *alias_columns(**metrics)
    )
    summary = with_subtotals(
        per_sku,
        ["category", "lot_mode"],
        sku_count=count_distinct("sku"),
        **{name: F.sum(name) for name in metrics},
    )
    accuracy = try_divide("exact_keys", "key_count").alias("accuracy")
    return summary.select(
        "category",
        "lot_mode",
        "key_count",
        "sku_count",
        accuracy,
        "qty_wms",
        "qty_erp",
        "surplus",
        "shortage",
    )


def top_gap_skus(comparison: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` SKUs per category by total absolute gap, each with its worst lot.

    Each salted partition is first reduced to its own top N, so no task has to rank a whole category.
    """
    abs_gap = F.abs("gap")
    metrics = alias_columns(
        gross_gap=F.sum(abs_gap),
        net_gap=F.sum("gap"),
        key_count=count("*"),
        worst_lot=F.min(struct(-abs_gap, "lot"))["lot"],
    )
    per_sku = filter_discrepancies(comparison).groupBy("category", "sku").agg(*metrics)

    def rank_within(*partition_cols: str) -> Column:
        return row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("gross_gap"), "sku")
        )

    salted = per_sku.withColumn(
        "part",
        pmod(xxhash64("sku"), lit(get_shuffle_partitions(comparison.sparkSession))),
    )
    candidates = salted.withColumn("place", rank_within("category", "part")).filter(
        col("place") <= top_n
    )
    ranked = candidates.select(
        "category", rank_within("category").alias("gap_rank"), *per_sku.columns[1:]
    )
    return ranked.filter(col("gap_rank") <= top_n)


def pareto_classes(
    comparison: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank discrepant keys by absolute gap and assign ABC classes by the cumulative share of preceding keys."""
    abs_gap = F.abs("gap")
    discrepancies = filter_discrepancies(comparison).select(*STOCK_KEY, "gap")
    ranked = with_running_and_grand_totals(
        discrepancies, [-abs_gap, *STOCK_KEY], gap_rank=lit(1), reached=abs_gap
    )
    prior_x100 = (col("reached") - abs_gap) * 100
    grand_total = col("all_reached")
    return ranked.select(
        *STOCK_KEY,
        "gap",
        "gap_rank",
        (col("reached").cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        first_match(
            [
                (prior_x100 < grand_total * a_percent, "A"),
                (prior_x100 < grand_total * b_percent, "B"),
            ],
            "C",
        ).alias("gap_class"),
    )


def split_gap_causes(comparison: DataFrame) -> DataFrame:
    """Compute how much of each discrepant SKU's gross gap nets out within lots and across lots."""
    per_lot = (
        filter_discrepancies(comparison)
        .groupBy("sku", "lot")
        .agg(*alias_columns(gross=F.sum(F.abs("gap")), net=F.sum("gap")))
    )
    gross = F.sum("gross")
    net = F.sum("net")
    abs_lot_net = F.sum(F.abs("net"))
    metrics = alias_columns(
        gross_gap=gross,
        net_gap=net,
        category_error=gross - abs_lot_net,
        lot_error=abs_lot_net - F.abs(net),
    )
    return per_lot.groupBy("sku").agg(*metrics)


def diagnose_unmatched(
    comparison: DataFrame, erp_lines: DataFrame, depots: Sequence[str]
) -> DataFrame:
    """Assign the most likely ``cause`` to each unmatched key in the comparison over ``depots``.

    To avoid a self-join on SKU, each partial key is aggregated to a flag for whether it exists in
    both systems. An unmatched key exists in only one system, so it cannot set that flag by itself.
    """
    keys = checkpoint_eagerly(comparison.select(*STOCK_KEY, "status", "gap"))
    status = col("status")
    other_depot_keys = (
        erp_lines.filter(~col("depot").isin(*depots)).select(*STOCK_KEY).distinct()
    )
    unmatched = join_on(
        filter_unmatched(keys),
        other_depot_keys.withColumn("elsewhere", lit(True)),
        STOCK_KEY,
        "left",
    )
    causes = [(col("elsewhere") & (status == WMS_ONLY), "OTHER_DEPOT")]

    in_both_systems = bool_or(status != ERP_ONLY) & bool_or(status != WMS_ONLY)
    for cause, partial_key in _PARTIAL_MATCH_KEYS.items():
        shared_keys = (
            keys.groupBy(*partial_key).agg(in_both_systems.alias(cause)).filter(cause)
        )
        unmatched = join_on(unmatched, shared_keys, partial_key, "left")
        causes.append((col(cause), cause))
    return unmatched.select(
        *keys.columns, first_match(causes, "UNKNOWN_SKU").alias("cause")
    )


def recount_sample(
    comparison: DataFrame,
    seed: int = 0,
    balanced_percent: int = 2,
    other_percent: int = 10,
) -> DataFrame:
    """Draw a sample stratified by category and status, rounding sizes up and adding sampling weights.

    The keys with the lowest seeded hash are selected, so the sample does not depend on row order.
    """
    strata_cols = ["category", "status"]
    keys = comparison.select(
        *STOCK_KEY, "status", "gap", xxhash64(lit(seed), *STOCK_KEY).alias("lottery")
    )
    ranked = with_running_totals(
        keys, strata_cols, ["lottery", "sku", "lot"], place=lit(1)
    )
    percent = when(col("status") == BALANCED, balanced_percent).otherwise(other_percent)
    size_aggs = alias_columns(
        stratum_size=count("*"), quota=ceil(count("*") * percent / 100)
    )

    stratum_size = col("stratum_size")
    sample_size = col("quota")
    sampled = join_on(
        ranked, ranked.groupBy(*strata_cols).agg(*size_aggs), strata_cols
    ).filter(col("place") <= sample_size)
    return sampled.select(
        *STOCK_KEY,
        "status",
        "gap",
        stratum_size,
        (stratum_size / sample_size).alias("weight"),
    )


def suggest_quality_mappings(
    wms_rows: DataFrame, comparison: DataFrame, unmapped_category: str
) -> DataFrame:
    """Suggest a category for each unmapped quality code by plurality vote.

    Stock under an unmapped code is missing from its true category. Each SKU and lot therefore counts
    as a vote for the categories in which the ERP has a surplus of exactly that quantity.
    """
    unmapped = sum_wms(
        wms_rows.filter(col("category") == unmapped_category), ["sku", "lot", "quality"]
    )
    surpluses = comparison.filter(col("gap") < 0).select(
        *STOCK_KEY, (-col("gap")).alias("qty_wms")
    )
    matches = join_on(unmapped, surpluses, ["sku", "lot", "qty_wms"])
    votes = matches.groupBy("quality", "category").agg(count("*").alias("votes"))
    quality_window = Window.partitionBy("quality")
    return votes.withColumns(
        {
            "confidence": col("votes") / F.sum("votes").over(quality_window),
            "suggested": row_number().over(
                quality_window.orderBy(desc("votes"), "category")
            )
            == 1,
        }
    )
