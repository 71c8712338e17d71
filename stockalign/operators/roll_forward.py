"""Explain how each key's gap has changed since the stock snapshot, using both systems' change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stockalign.functions.quantities import coalesce_zero, row_total, total
from stockalign.operators import extract
from stockalign.operators.classify import with_configured_category
from stockalign.operators.ordering import with_running_totals
from stockalign.operators.reconcile import filter_by_depots
from stockalign.operators.relational import join_on, alias_columns, union_all
from stockalign.operators.standardize import standardize_erp
from stockalign.schemas import STOCK_KEY, POSITION_KEY
from stockalign.scratch import materialize
from stockalign.settings import DEFAULT_SETTINGS, Settings


def compute_change_deltas(changes: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicate ERP changes and return each one's position, ``movement_id`` and quantity delta as ``qty``.

    A change record contains the new balance. That balance is added to its own delta and subtracted from
    the position's next one, which avoids a window over all changes of a hot position.
    """
    balance = when(col("op") == "D", 0).otherwise(coalesce_zero("qty"))
    deduplicated = changes.dropDuplicates(["change_id"]).withColumn("qty", balance)
    sequenced = with_running_totals(
        deduplicated, POSITION_KEY, ["changed_at", "change_id"], turn=lit(1)
    )
    previous_balances = union_all([sequenced, locations.withColumn("turn", lit(0))])
    previous_balances = previous_balances.select(
        *POSITION_KEY, *alias_columns(turn=col("turn") + 1, qty=-col("qty"))
    )
    aggregations = alias_columns(
        change_id=F.max("change_id"), movement_id=F.max("movement_id"), qty=total("qty")
    )
    deltas = (
        union_all([sequenced, previous_balances])
        .groupBy(*POSITION_KEY, "turn")
        .agg(*aggregations)
    )
    return deltas.filter("change_id IS NOT NULL").select(
        *POSITION_KEY, "movement_id", "qty"
    )


def roll_gaps_forward(
    comparison: DataFrame,
    movements: DataFrame,
    deltas: DataFrame,
    item_lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Roll ``opening_gap`` forward to ``closing_gap`` for each key affected by a movement or an ERP change.

    ``unposted`` is the quantity of movements that no ERP change references. ``misposted`` is the quantity
    of the other movements, minus what the ERP posted to this key for any movement. ``manual`` is what
    the ERP removed without a known movement. ``item_lookup`` comes from ``extract.item_lookup``.
    """
    deltas = materialize(deltas)

    def with_match_flag(df: DataFrame, other: DataFrame) -> DataFrame:
        movement_ids = (
            other.select("movement_id")
            .dropna()
            .distinct()
            .withColumn("is_matched", lit(True))
        )
        return join_on(df, movement_ids, ["movement_id"], "left").fillna(
            False, "is_matched"
        )

    enriched_deltas = extract.enrich_positions(
        extract.filter_included_depots(with_match_flag(deltas, movements), settings),
        item_lookup,
        keep=["is_matched"],
    )
    erp_postings = filter_by_depots(
        standardize_erp(enriched_deltas, keep=["is_matched"]), settings.regulated_depots
    )
    entries = [
        with_match_flag(movements, deltas),
        with_configured_category(erp_postings, settings),
        comparison.select(*STOCK_KEY, "gap"),
    ]

    is_matched = col("is_matched")
    gap_components = {
        "opening_gap": total("gap"),
        "unposted": total("qty", ~is_matched),
        "misposted": total("qty", is_matched) - total("qty_erp", is_matched),
        "manual": -total("qty_erp", ~is_matched),
    }
    key_totals = (
        union_all(entries)
        .groupBy(*STOCK_KEY)
        .agg(count(is_matched).alias("events"), *alias_columns(**gap_components))
    )
    return key_totals.filter("events > 0").select(
        *STOCK_KEY, *gap_components, row_total(gap_components).alias("closing_gap")
    )
