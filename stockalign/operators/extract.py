"""Raw stock extracts. Codes are compared exactly as stored; cleaning happens downstream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stockalign.operators.ordering import with_running_totals
from stockalign.schemas import HOLDING_KEY, LONG, POSITION_KEY, columns
from stockalign.settings import DEFAULT_SETTINGS, Settings

# Placeholder in the ERP extract for an item without a warehouse alias.
NO_ALIAS = "N/A"

ITEM_LOOKUP_SCHEMA = columns("item", "alias_sku", "item_type", copies=LONG)


def filter_included_depots(
    locations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the ERP rows whose depot is neither null nor excluded."""
    depot = col("depot")
    return locations.filter(depot.isNotNull() & ~depot.isin(*settings.excluded_depots))


def filter_warehouse_aliases(
    aliases: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the alias rows for warehouse codes, as opposed to barcodes and supplier codes."""
    return aliases.filter(
        (col("alias_type") == settings.alias_type)
        & (col("alias_qualifier") == settings.alias_qualifier)
    )


def filter_on_hand(
    units: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the WMS units or movements with the configured activity and an on-hand stock type."""
    return units.filter(
        (col("activity") == settings.activity)
        & col("stock_type").isin(*settings.stock_types)
    )


def sum_positions(locations: DataFrame) -> DataFrame:
    """Sum ``qty`` per ERP position; the sum is null if all input quantities are null."""
    return locations.groupBy(*POSITION_KEY).agg(F.sum("qty").alias("qty"))


def sum_holdings(units: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum ``qty`` per site, SKU, quality, lot and any extra keys; the sum is null if all input quantities are null."""
    return units.groupBy(*extra_keys, *HOLDING_KEY).agg(F.sum("qty").alias("qty"))


def item_lookup(
    aliases: DataFrame, items: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a lookup of each item's warehouse alias and type combinations, with their source row pair counts.

    Duplicate rows are counted before the join to avoid row explosion on heavily duplicated items.
    """
    has_item = col("item").isNotNull()
    alias_counts = (
        filter_warehouse_aliases(aliases, settings)
        .filter(has_item)
        .groupBy("item", "alias_sku")
        .count()
    )
    type_counts = items.filter(has_item).groupBy("item", "item_type").count()
    fanout = coalesce(alias_counts["count"], lit(1)) * coalesce(
        type_counts["count"], lit(1)
    )
    joined = alias_counts.join(type_counts, "item", "full")
    return joined.select("item", "alias_sku", "item_type", fanout.alias("copies"))


def enrich_positions(
    positions: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Left join aggregated positions to their alias and type from ``item_lookup``, keeping unmatched items.

    Like a plain join, this repeats the full quantity for each of an item's aliases and types, and
    multiplies it for duplicate alias or master rows. ``data_quality.find_extract_fanout`` detects such items.
    """
    return positions.join(lookup, "item", "left").select(
        *keep,
        "item",
        "item_type",
        "depot",
        "loc",
        "lot",
        (col("qty") * coalesce("copies", lit(1))).alias("qty"),
        coalesce("alias_sku", lit(NO_ALIAS)).alias("alias_sku"),
    )


def extract_erp_stock(
    locations: DataFrame,
    aliases: DataFrame,
    items: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Extract ERP stock per item, type, depot, location, lot and warehouse alias."""
    positions = sum_positions(filter_included_depots(locations, settings))
    return enrich_positions(positions, item_lookup(aliases, items, settings))


def extract_purchase_orders(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the depot and number of each purchase order for the order depot, keeping duplicates."""
    return orders.filter(col("depot") == settings.order_depot).select("depot", "po")


def extract_wms_stock(
    units: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract WMS stock on hand, summed per site. The site column is dropped, so keys may be duplicated."""
    return sum_holdings(filter_on_hand(units, settings)).select(
        "sku", "quality", "qty", "lot"
    )


def add_line_numbers(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Prepend a 1-based ``line_no`` column, ordered by ``sort_keys`` ascending with nulls first."""
    return with_running_totals(df, [], sort_keys, line_no=lit(1)).select(
        "line_no", *df.columns
    )
