"""Approximate aggregations using mergeable sketches, where exact results would shuffle every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from stockalign.operators.compare import filter_discrepancies
from stockalign.operators.relational import (
    create_literal_df,
    alias_columns,
    union_all,
    with_subtotals,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# Sketches are pre-aggregated into this many groups, so that no single task receives them all.
_SKETCH_GROUPS = 256


def _with_sketch_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "sketch_group", pmod(spark_partition_id(), lit(_SKETCH_GROUPS))
    )


def estimate_cardinalities(units: DataFrame) -> DataFrame:
    """Estimate distinct SKU, lot and SKU-lot counts of standardized units, by site and category with subtotals.

    Each unit is sketched once; the subtotals are unions of those sketches.
    """
    has_lot = col("lot").isNotNull()
    hashes_by_metric = {
        "sku_count": xxhash64("sku"),
        "lot_count": when(has_lot, xxhash64("lot")),
        "pair_count": when(has_lot, xxhash64("sku", "lot")),
    }
    sketches = (
        _with_sketch_group(units)
        .groupBy("site", "category", "sketch_group")
        .agg(
            count("*").alias("unit_count"),
            *(
                hll_sketch_agg(value, _HLL_BITS).alias(name)
                for name, value in hashes_by_metric.items()
            ),
        )
    )
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name)) for name in hashes_by_metric
    }
    return with_subtotals(
        sketches, ["site", "category"], unit_count=F.sum("unit_count"), **estimates
    )


def estimate_gap_quantiles(comparison: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of the absolute gaps, per category and overall (null category).

    If there are no gaps, returns only the overall row, with a zero key count and null percentiles.
    """
    percentiles = (50, 90, 99)
    absolute_gaps = filter_discrepancies(comparison).select(
        "category", F.abs("gap").cast("double").alias("size")
    )
    quantiles = percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    aggregations = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    category_stats = absolute_gaps.rollup("category").agg(
        count("*").alias("key_count"), *aggregations
    )
    with_total = union_all(
        [
            category_stats,
            create_literal_df(comparison.sparkSession, ["key_count"], [[0]]),
        ]
    )
    return with_total.groupBy("category").agg(
        *(F.max(name).alias(name) for name in category_stats.columns[1:])
    )


def estimate_frequent_codes(units: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find every SKU and lot that occurs in at least a ``min_support`` fraction of the units.

    A frequent-items sketch of n entries overestimates a count by at most 3.5 / n of the rows. It is
    sized for an error of a quarter of ``min_support``, and the reporting threshold is three quarters
    of it, so no code below half of ``min_support`` is returned.
    """
    max_tracked = lit(math.ceil(14 / min_support))
    top_k = lit(math.ceil(2 / min_support) + 1)
    codes = _with_sketch_group(units).unpivot(
        "sketch_group", ["sku", "lot"], "field", "code"
    )
    sketch = call_function("approx_top_k_accumulate", col("code"), max_tracked)
    partial_sketches = codes.groupBy("field", "sketch_group").agg(
        *alias_columns(units=count("*"), sketch=sketch)
    )

    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    field_sketches = partial_sketches.groupBy("field").agg(
        *alias_columns(units=F.sum("units"), sketch=merged_sketch)
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    candidates = field_sketches.select(
        "field", "units", inline(top_items).alias("code", "unit_count")
    )
    is_frequent = col("code").isNotNull() & (
        col("unit_count") >= col("units") * (0.75 * min_support)
    )
    return candidates.filter(is_frequent).drop("units")
