"""Reconcile WMS rows against ERP stock and find the residual (unmatched) ERP lines."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from stockalign import schemas
from stockalign.functions.labels import in_lot_mode, residual_reason
from stockalign.functions.quantities import coalesce_zero, row_total, total
from stockalign.operators.relational import join_in_place, join_on, union_all
from stockalign.schemas import FLAG_COLUMNS, STOCK_KEY, stock_column
from stockalign.settings import LOT_MODES, Flow


def pivot_depots(
    erp_lines: DataFrame,
    depots: Sequence[str],
    group_cols: Sequence[str],
    *extra_aggs: Column,
    depot_col: str = "depot",
    value_col: str = "qty_erp",
) -> DataFrame:
    """Pivot to one row per ``group_cols`` with a ``stock_<depot>`` column per depot, zero where it has no lines.

    Conditional sums need one shuffle, whereas ``pivot`` needs two. Lines from other depots add no stock,
    but still produce a row for their group. ``extra_aggs`` are additional aggregates over the same lines.
    """
    stock_aggs = [
        total(value_col, col(depot_col) == depot).alias(stock_column(depot))
        for depot in depots
    ]
    return erp_lines.groupBy(*group_cols).agg(*extra_aggs, *stock_aggs)


def filter_by_depots(
    erp_lines: DataFrame, depots: Sequence[str], depot_col: str = "depot"
) -> DataFrame:
    """Filter ERP lines to the given depots."""
    return erp_lines.filter(col(depot_col).isin(*depots))


def sum_wms(wms_rows: DataFrame, keys: Sequence[str] = STOCK_KEY) -> DataFrame:
    """Sum WMS stock per key."""
    return wms_rows.groupBy(*keys).agg(total("qty_wms").alias("qty_wms"))


def with_gap(df: DataFrame, depots: Sequence[str]) -> DataFrame:
    """Fill null depot stock with zero, and add ``stock_total`` and ``gap``.

    The gap is WMS minus ERP, so a negative gap means an ERP surplus.
    """
    stock_cols = [stock_column(depot) for depot in depots]
    filled = df.withColumns(
        {name: coalesce_zero(name) for name in stock_cols}
        | {"stock_total": row_total(stock_cols)}
    )
    return filled.withColumn("gap", col("qty_wms") - col("stock_total"))


def reconciliation_schema(depots: Sequence[str], flows: Sequence[Flow]) -> StructType:
    """Return the output schema of ``reconcile``."""
    return schemas.reconciliation(
        depots, [name for flow in flows for name in flow.split_by]
    )


def _group_compatible_flows(flows: Sequence[Flow]) -> list[list[Flow]]:
    """Group flows that have the same matching settings and can share one join, as the default flows do."""
    groups = defaultdict(list)
    for flow in flows:
        groups[
            flow.key, tuple(flow.split_by), flow.erp_value, flow.depot_column
        ].append(flow)
    return list(groups.values())


def _filter_by_flows(df: DataFrame, flows: Sequence[Flow]) -> DataFrame:
    modes = {flow.lot_mode for flow in flows}
    return df if modes == set(LOT_MODES) else df.filter(in_lot_mode(*modes))


def _join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    in_place: bool,
) -> DataFrame:
    # A coarser join key needs a shuffle anyway, and may be skewed.
    join_fn = (
        join_in_place if in_place and set(STOCK_KEY) <= set(join_keys) else join_on
    )
    return join_fn(left, right, join_keys, how)


def _reconcile_flow_group(
    wms_rows: DataFrame,
    erp_lines: DataFrame,
    depots: Sequence[str],
    flows: Sequence[Flow],
    in_place: bool,
) -> DataFrame:
    base_flow = flows[0]

    def get_wms_stock(flow: Flow) -> DataFrame:
        flow_rows = _filter_by_flows(wms_rows, [flow]).withColumn(
            "qty_wms", col(flow.wms_value)
        )
        return sum_wms(flow_rows, base_flow.key) if flow.sum_wms else flow_rows

    lines = _filter_by_flows(
        filter_by_depots(erp_lines, depots, base_flow.depot_column), flows
    )
    group_cols = [*base_flow.key, *base_flow.split_by]
    erp_stock = pivot_depots(
        lines,
        depots,
        group_cols,
        depot_col=base_flow.depot_column,
        value_col=base_flow.erp_value,
    )
    return with_gap(
        _join(
            union_all(map(get_wms_stock, flows)),
            erp_stock,
            base_flow.key,
            "left",
            in_place,
        ),
        depots,
    )


def reconcile(
    wms_rows: DataFrame,
    erp_lines: DataFrame,
    depots: Sequence[str],
    flows: Sequence[Flow],
    in_place: bool = False,
) -> DataFrame:
    """Left-join WMS stock to per-depot ERP stock for each flow.

    ERP-only keys are excluded; ``find_residuals`` lists them. Columns that a flow aggregates away are
    null. If a flow does not aggregate WMS rows, each row is compared with the key's total ERP
    stock, and a key with several item types repeats its WMS stock once per type. Use
    ``compare.compare`` for additive metrics.

    ``in_place`` avoids all shuffles if the inputs are co-partitioned by ``STOCK_KEY``. It never changes the result.
    """
    reconciled = union_all(
        _reconcile_flow_group(wms_rows, erp_lines, depots, flow_group, in_place)
        for flow_group in _group_compatible_flows(flows)
    )
    schema = reconciliation_schema(depots, flows)
    missing_cols = {
        name: lit(None) for name in set(schema.names) - set(reconciled.columns)
    }
    return schemas.conform_to_schema(reconciled.withColumns(missing_cols), schema)


def _reconcile_aggregated(
    wms_rows: DataFrame,
    erp_lines: DataFrame,
    depots: Sequence[str],
    group_cols: Sequence[str],
    *extra_aggs: Column,
    in_place: bool,
) -> DataFrame:
    if not in_place:
        # Both sides are aggregated, so there is no key skew. Filling null lots with '' (never a valid
        # cleaned lot) lets the join skip null handling and reuse the partitioning of the aggregations.
        wms_rows = wms_rows.fillna("", "lot")
        erp_lines = erp_lines.fillna("", "lot")
    wms_stock = sum_wms(wms_rows)
    erp_stock = pivot_depots(
        filter_by_depots(erp_lines, depots), depots, group_cols, *extra_aggs
    )
    stock_cols = [stock_column(depot) for depot in depots]
    dimension_cols = [name for name in erp_stock.columns if name not in stock_cols]
    joined = (
        join_in_place(wms_stock, erp_stock, STOCK_KEY, "left")
        if in_place
        else wms_stock.join(erp_stock, list(STOCK_KEY), "left")
    )
    reconciled = joined.select(*dimension_cols, "qty_wms", *stock_cols)
    return with_gap(reconciled.withColumn("lot", nullif("lot", lit(""))), depots)


def reconcile_by_key(
    wms_rows: DataFrame,
    erp_lines: DataFrame,
    depots: Sequence[str],
    in_place: bool = False,
) -> DataFrame:
    """Reconcile with WMS stock summed per key, returning one row per key and item type.

    Regulation uses this grain, since a balanced key that is spread over several sites or qualities
    would otherwise look like a surplus.
    """
    return _reconcile_aggregated(
        wms_rows, erp_lines, depots, [*STOCK_KEY, "item_type"], in_place=in_place
    )


def reconcile_with_flags(
    wms_rows: DataFrame,
    flagged_lines: DataFrame,
    depots: Sequence[str],
    split_by: Sequence[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Reconcile to one row per WMS key and ``split_by`` value, setting each flag if any of its ERP lines has it."""
    flag_aggs = [F.max(name).alias(name) for name in FLAG_COLUMNS]
    reconciled = _reconcile_aggregated(
        wms_rows,
        flagged_lines,
        depots,
        [*STOCK_KEY, *split_by],
        *flag_aggs,
        in_place=in_place,
    )
    return reconciled.fillna(0, FLAG_COLUMNS)


def to_residuals(erp_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project unmatched ERP lines to the ``keep`` columns followed by the residual columns."""
    return erp_lines.select(
        *keep,
        "sku_erp",
        "sku",
        "lot",
        "depot",
        "category",
        "qty_erp",
        residual_reason(),
    )


def find_residuals(
    erp_lines: DataFrame,
    wms_rows: DataFrame,
    flows: Sequence[Flow],
    in_place: bool = False,
) -> DataFrame:
    """Return ERP lines from any depot that have no matching WMS row in their flow. Quantities are ignored."""

    def find_unmatched(flow_group: Sequence[Flow]) -> DataFrame:
        join_keys = flow_group[0].key
        wms_keys = _filter_by_flows(wms_rows, flow_group).select(*join_keys).distinct()
        return _join(
            _filter_by_flows(erp_lines, flow_group),
            wms_keys,
            join_keys,
            "left_anti",
            in_place,
        )

    return to_residuals(union_all(map(find_unmatched, _group_compatible_flows(flows))))
