"""Add categories and flags to standardized rows without dropping or duplicating any."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stockalign.functions.labels import map_quality_to_category, category_from_rules
from stockalign.settings import DEFAULT_SETTINGS, CategoryRule, Settings


def categorize_wms(
    wms_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the ERP ``category`` mapped from each row's quality code."""
    category = map_quality_to_category(
        col("quality"), settings.quality_categories, settings.unmapped_category
    )
    return wms_rows.withColumn("category", category)


def categorize_erp(
    erp_lines: DataFrame, rules: Sequence[CategoryRule], default: str | None = None
) -> DataFrame:
    """Derive ``category`` from depot and location, and keep the location as ``loc``.

    A line that matches no rule falls back to ``default``, or to its location if no default is given.
    """
    location = col("category")
    category = category_from_rules(col("depot"), location, rules, default).alias(
        "category"
    )
    return erp_lines.select(
        "sku",
        "sku_erp",
        "lot",
        "depot",
        location.alias("loc"),
        category,
        "item_type",
        "qty_erp",
    )


def with_configured_category(
    erp_lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the category rules to the ERP lines if they are enabled in the settings."""
    if not settings.use_category_rules:
        return erp_lines
    category = category_from_rules(
        col("depot"),
        col("category"),
        settings.category_rules,
        settings.unmapped_erp_category,
    )
    return erp_lines.withColumn("category", category)


def flag_depots(erp_lines: DataFrame, depots: Sequence[str]) -> DataFrame:
    """Add ``in_flagged_depot``: 1 for a line in one of the depots, else 0."""
    return erp_lines.withColumn(
        "in_flagged_depot", when(col("depot").isin(*depots), 1).otherwise(0)
    )


def flag_order_lots(erp_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Add ``is_po_lot``: 1 for a line whose lot exactly matches a purchase order number, else 0."""
    # Lines without a lot all share one join key. The null-safe join lets AQE split the skewed partition.
    po_numbers = purchase_orders.filter(col("po").isNotNull()).select("po").distinct()
    joined = erp_lines.join(po_numbers, col("lot").eqNullSafe(col("po")), "left")
    return joined.select(
        *erp_lines.columns, col("po").isNotNull().cast("int").alias("is_po_lot")
    )


def flag_erp(
    erp_lines: DataFrame,
    purchase_orders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the ``in_flagged_depot`` and ``is_po_lot`` flags to the ERP lines."""
    return flag_order_lots(
        flag_depots(erp_lines, settings.flagged_depots), purchase_orders
    )
