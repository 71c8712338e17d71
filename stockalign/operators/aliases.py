"""Operations on the alias graph, which links item numbers to warehouse codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from stockalign.functions.quantities import total
from stockalign.functions.text import clean_optional
from stockalign.operators.extract import filter_warehouse_aliases
from stockalign.operators.graph import connected_components
from stockalign.operators.relational import alias_columns, union_all
from stockalign.operators.standardize import clean_positions
from stockalign.scratch import materialize, materialize_and_check_any
from stockalign.settings import DEFAULT_SETTINGS, Settings


def alias_links(aliases: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return cleaned edges from ``item`` to warehouse ``alias``, dropping those with a placeholder endpoint."""
    endpoint_cols = alias_columns(
        item=clean_optional("item"), alias=clean_optional("alias_sku")
    )
    return filter_warehouse_aliases(aliases, settings).select(endpoint_cols).dropna()


def alias_families(links: DataFrame) -> DataFrame:
    """Return each linked ``code``, its ``family`` (smallest code in its connected component) and ``family_size``."""
    return connected_components(links.select("item", "alias")).toDF(
        "code", "family", "family_size"
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each item's smallest alias to a terminal code, or mark the path as a ``LOOP``.

    Uses pointer jumping: each iteration doubles the path length. A path to a terminal code contains
    codes at every shorter distance from it, so once an iteration resolves nothing, only loops remain.
    """
    successors = (
        links.filter(col("item") != col("alias"))
        .groupBy("item")
        .agg(F.min("alias").alias("successor"))
    )
    initial_cols = alias_columns(
        reached=col("successor"), hops=lit(1).cast("long"), is_resolved=lit(False)
    )
    paths = materialize(successors.select("item", "successor", *initial_cols))
    resolved: list[DataFrame] = []
    made_progress = True
    while made_progress:
        pending = paths.filter("NOT is_resolved")
        resolved.append(paths.filter("is_resolved"))
        paths, made_progress = materialize_and_check_any(
            _extend_paths(pending, union_all([*resolved, pending])), col("is_resolved")
        )

    is_resolved = col("is_resolved")
    result_cols = alias_columns(
        final_sku=when(is_resolved, col("reached")),
        hops=when(is_resolved, col("hops").cast("int")),
        status=when(is_resolved, "RESOLVED").otherwise("LOOP"),
    )
    return union_all([*resolved, paths]).select("item", "successor", *result_cols)


def _extend_paths(pending_paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each pending path with the known path from its current endpoint."""
    next_paths = known_paths.select(
        col("item").alias("reached"),
        struct("reached", "hops", "is_resolved").alias("onward"),
    )
    extended_cols = alias_columns(
        reached=coalesce("onward.reached", "reached"),
        hops=col("hops") + coalesce("onward.hops", lit(0)),
        is_resolved=coalesce("onward.is_resolved", lit(True)),
    )
    return pending_paths.join(next_paths, "reached", "left").select(
        "item", "successor", *extended_cols
    )


def reconcile_families(
    locations: DataFrame,
    wms_rows: DataFrame,
    families: DataFrame,
    depots: Sequence[str],
) -> DataFrame:
    """Compare ERP and WMS stock per alias family and category; an unlinked code forms its own family."""
    erp_positions = clean_positions(locations).filter(col("depot").isin(*depots))
    combined = union_all(
        [
            erp_positions.select(
                alias_columns(code=col("item"), category=col("loc"), qty_erp=col("qty"))
            ),
            wms_rows.select(col("sku").alias("code"), "category", "qty_wms"),
        ]
    )
    qty_sums = alias_columns(qty_wms=total("qty_wms"), qty_erp=total("qty_erp"))
    per_code = (
        combined.groupBy("code", "category")
        .agg(*qty_sums)
        .join(families, "code", "left")
    )
    per_family = per_code.groupBy(
        coalesce("family", "code").alias("family"), "category"
    )
    family_totals = per_family.agg(count("*").alias("code_count"), *qty_sums)
    return family_totals.withColumn("gap", col("qty_wms") - col("qty_erp"))
