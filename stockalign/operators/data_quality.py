"""Data quality checks that detect and quantify issues that would distort a reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)

from stockalign.functions.labels import first_match
from stockalign.functions.quantities import coalesce_zero, total
from stockalign.functions.text import clean_optional, is_missing, skeleton, strip
from stockalign.operators import extract
from stockalign.operators.classify import categorize_erp
from stockalign.operators.relational import (
    join_on,
    create_literal_df,
    alias_columns,
    union_all,
)
from stockalign.schemas import STOCK_KEY
from stockalign.scratch import checkpoint_eagerly
from stockalign.settings import DEFAULT_SETTINGS, Settings

# Each system's product, location and stock grade columns, keyed by their common name.
_CHECKED_COLUMNS = {
    "erp": {"code": "item", "place": "depot", "grade": "loc"},
    "wms": {"code": "sku", "place": "site", "grade": "quality"},
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column for nulls, exact distinct count, padding and placeholders, in one scan per table."""
    group_keys = ["table_name", "column_name", "is_text"]
    all_metadata, unpivoted_dfs = [], []
    for table_name, table in tables.items():
        column_metadata = [
            (table_name, name, dtype == "string") for name, dtype in table.dtypes
        ]
        value_structs = [
            struct(*map(lit, column), col(column[1]).cast("string"))
            for column in column_metadata
        ]
        unpivoted_dfs.append(
            table.select(inline(array(*value_structs)).alias(*group_keys, "value"))
        )
        all_metadata += column_metadata

    # Each distinct value is checked only once. The metadata rows keep empty tables in the output.
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy(*group_keys, "value")
        .agg(count("*").alias("rows"))
    )
    value, is_text = col("value"), col("is_text")
    agg_exprs = alias_columns(
        row_count=total("rows"),
        null_count=total("rows", value.isNull()),
        distinct_count=count(value),
        padded_count=when(is_text, total("rows", strip(value) != value)),
        placeholder_count=when(
            is_text, total("rows", value.isNotNull() & is_missing("value"))
        ),
        max_length=when(is_text, F.max(length(value))),
    )
    combined = union_all(
        [
            value_counts,
            create_literal_df(value_counts.sparkSession, group_keys, all_metadata),
        ]
    )
    return combined.groupBy(*group_keys).agg(*agg_exprs).drop("is_text")


def _row_checks(source: str) -> list[tuple[Column, str]]:
    missing_value_checks = [
        (is_missing(name), f"NO_{common_name.upper()}")
        for common_name, name in _CHECKED_COLUMNS[source].items()
    ]
    return [
        *missing_value_checks,
        (col("qty").isNull(), "NO_QTY"),
        (col("qty") < 0, "NEGATIVE_QTY"),
    ]


def check_erp_rows(locations: DataFrame, items: DataFrame) -> DataFrame:
    """Validate ERP stock rows, adding the first failed check as ``reason`` (null for valid rows)."""
    known_items = items.select("item").distinct().withColumn("is_known", lit(True))
    reason = first_match(
        [*_row_checks("erp"), (col("is_known").isNull(), "UNKNOWN_ITEM")]
    )
    return join_on(locations, known_items, ["item"], "left").select(
        *locations.columns, reason.alias("reason")
    )


def check_wms_rows(units: DataFrame) -> DataFrame:
    """Validate WMS units, adding the first failed check as ``reason`` (null for valid rows)."""
    return units.withColumn("reason", first_match(_row_checks("wms")))


def get_invalid_rows(checked_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``"erp"`` and ``"wms"`` rows that failed validation, with raw values under common column names."""
    return union_all(
        df.filter(col("reason").isNotNull()).select(
            lit(source).alias("source"),
            *(
                col(name).alias(common_name)
                for common_name, name in _CHECKED_COLUMNS[source].items()
            ),
            "lot",
            "qty",
            "reason",
        )
        for source, df in checked_by_source.items()
    )


def find_extract_fanout(
    locations: DataFrame,
    aliases: DataFrame,
    items: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find items whose stock is duplicated by join fan-out in the ERP extract, and the overcounted quantity."""
    combined = union_all(
        [
            extract.filter_included_depots(locations, settings).select(
                "item", coalesce_zero("qty").alias("qty")
            ),
            extract.filter_warehouse_aliases(aliases, settings).select(
                "item", lit(1).alias("alias_row")
            ),
            items.select("item", lit(1).alias("master_row")),
        ]
    )
    agg_exprs = alias_columns(
        alias_rows=count("alias_row"),
        master_rows=count("master_row"),
        booked_qty=F.sum("qty"),
    )
    per_item = combined.filter(col("item").isNotNull()).groupBy("item").agg(*agg_exprs)
    fanout = greatest("alias_rows", lit(1)) * greatest("master_rows", lit(1))
    booked_qty = col("booked_qty")
    return per_item.filter(booked_qty.isNotNull() & (fanout > 1)).select(
        "item",
        "alias_rows",
        "master_rows",
        *alias_columns(
            copies=fanout, booked_qty=booked_qty, phantom_qty=booked_qty * (fanout - 1)
        ),
    )


def find_duplicate_comparisons(
    reconciliation: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Find duplicate keys in the reconciliation and check them against the comparison for the same depots."""
    per_type = reconciliation.groupBy(*STOCK_KEY, "item_type").agg(
        *alias_columns(rows=count("*"), gap=F.sum("gap"), lowest=F.min("gap"))
    )
    agg_exprs = alias_columns(
        row_count=F.sum("rows"),
        type_count=count("item_type"),
        reported_gap=F.sum("gap"),
        lowest=F.min("lowest"),
    )
    duplicates = (
        per_type.groupBy(*STOCK_KEY).agg(*agg_exprs).filter(col("row_count") > 1)
    )
    with_true_gap = join_on(
        duplicates,
        comparison.select(*STOCK_KEY, col("gap").alias("true_gap")),
        STOCK_KEY,
    )
    is_false_surplus = (col("lowest") < 0) & (col("true_gap") >= 0)
    return with_true_gap.withColumn("false_surplus", is_false_surplus).drop("lowest")


def find_spelling_variants(erp_lines: DataFrame, wms_rows: DataFrame) -> DataFrame:
    """Find SKUs and lots that share a normalized form (``skeleton``), each with the most frequent spelling."""
    occurrences = union_all(
        df.unpivot([], ["sku", "lot"], "field", "spelling").withColumn(
            "in_erp", lit(in_erp)
        )
        for df, in_erp in ((erp_lines, True), (wms_rows, False))
    )
    count_exprs = alias_columns(
        erp_rows=count_if("in_erp"), wms_rows=count_if(~col("in_erp"))
    )
    spellings = (
        occurrences.filter(col("spelling").isNotNull())
        .groupBy("field", "spelling")
        .agg(*count_exprs)
    )
    spellings = checkpoint_eagerly(
        spellings.withColumn("skeleton", skeleton("spelling"))
    ).filter(col("skeleton") != "")

    most_frequent = F.min(struct(-(col("erp_rows") + col("wms_rows")), "spelling"))[
        "spelling"
    ]
    groups = spellings.groupBy("field", "skeleton").agg(
        *alias_columns(preferred=most_frequent, variants=count("*"))
    )
    variants = join_on(
        spellings, groups.filter(col("variants") > 1), ["field", "skeleton"]
    )
    return variants.select(
        "field", "spelling", "skeleton", "preferred", "erp_rows", "wms_rows"
    )


def unmapped_codes(
    erp_lines: DataFrame, wms_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find quality codes and depot-location pairs with no category mapping, and the stock affected."""
    categorized_erp = categorize_erp(
        erp_lines, settings.category_rules, settings.unmapped_category
    )
    erp_cols = alias_columns(
        source=lit("erp"), depot=col("depot"), code=col("loc"), qty=col("qty_erp")
    )
    wms_cols = alias_columns(source=lit("wms"), code=col("quality"), qty=col("qty_wms"))
    combined = union_all(
        [
            categorized_erp.select("sku", "category", *erp_cols),
            wms_rows.select("sku", "category", *wms_cols),
        ]
    )
    unmapped = combined.filter(col("category") == settings.unmapped_category)
    agg_exprs = alias_columns(
        row_count=count("*"), sku_count=count_distinct("sku"), qty=F.sum("qty")
    )
    return unmapped.groupBy("source", "depot", "code").agg(*agg_exprs)


def stock_coverage(
    erp_lines: DataFrame, wms_rows: DataFrame, depots: Sequence[str]
) -> DataFrame:
    """Aggregate ERP line counts and stock by depot, category and the output that reports them.

    A line that has a WMS match but is outside the reconciled ``depots`` appears in neither output.
    """
    wms_keys = wms_rows.select(*STOCK_KEY).distinct().withColumn("is_held", lit(True))
    outcome = first_match(
        [
            (col("is_held").isNull(), "RESIDUAL"),
            (col("depot").isin(*depots), "RECONCILED"),
        ],
        "UNREPORTED",
    )
    groups = join_on(erp_lines, wms_keys, STOCK_KEY, "left").groupBy(
        "depot", "category", outcome.alias("outcome")
    )
    return groups.agg(*alias_columns(line_count=count("*"), qty_erp=F.sum("qty_erp")))


def purchase_order_stock(
    purchase_orders: DataFrame,
    erp_lines: DataFrame,
    wms_rows: DataFrame,
    order_depot: str,
) -> DataFrame:
    """Report where each purchase order's lot is stocked, and whether the raw order number can trigger the lot flag."""
    lot = clean_optional("po")
    combined = union_all(
        [
            purchase_orders.select(alias_columns(lot=lot, flaggable=lot == col("po"))),
            erp_lines.select("lot", "sku", "depot", "qty_erp"),
            wms_rows.select("lot", "qty_wms"),
        ]
    )
    in_order_depot = col("depot") == order_depot
    agg_exprs = {
        "flaggable": bool_or("flaggable"),
        "sku_count": count_distinct("sku"),
        f"qty_{order_depot}": total("qty_erp", in_order_depot),
        "qty_elsewhere": total("qty_erp", ~in_order_depot),
        "qty_wms": total("qty_wms"),
        "gap": total("qty_wms") - total("qty_erp"),
    }
    per_lot = (
        combined.filter(col("lot").isNotNull())
        .groupBy(col("lot").alias("po"))
        .agg(*alias_columns(**agg_exprs))
    )
    return per_lot.filter(col("flaggable").isNotNull())
