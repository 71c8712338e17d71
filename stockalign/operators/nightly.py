"""Quality checks, per-night comparisons, and gap and stock history for the archived nightly extracts.

A key has at most one row per night, so every window here is bounded by the number of nights, not by data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    last,
    lit,
    max_by,
    nullif,
    row_number,
    sort_array,
    when,
)

from stockalign.functions.labels import first_match
from stockalign.functions.quantities import parse_quantity, total
from stockalign.functions.times import (
    date_at_index,
    date_literal,
    index_of_date,
    is_in_dates,
)
from stockalign.operators.classify import categorize_wms, with_configured_category
from stockalign.operators.compare import SURPLUS, compare, filter_discrepancies
from stockalign.operators.relational import alias_columns, union_all
from stockalign.operators.standardize import standardize_erp, standardize_wms
from stockalign.schemas import STOCK_KEY
from stockalign.settings import DEFAULT_SETTINGS, Settings

SNAPSHOT_KEY = ("snapshot_date", *STOCK_KEY)
HISTORY_POSITION_KEY = ("sku_erp", "depot", "category", "lot")

# A surplus is confirmed once it has persisted for this many consecutive nights.
CONFIRMATION_NIGHTS = 3


def get_archive_dates(archive: DataFrame) -> list[date]:
    """Return the archive's distinct snapshot dates in ascending order."""
    return archive.agg(sort_array(collect_set("snapshot_date"))).first()[0]


def standardize_erp_archive(erp_archive: DataFrame) -> DataFrame:
    """Standardize the ERP lines of every snapshot."""
    return standardize_erp(erp_archive, keep=["snapshot_date"])


def standardize_wms_archive(
    wms_archive: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardize and categorize the WMS rows of every snapshot."""
    return categorize_wms(
        standardize_wms(wms_archive, keep=["snapshot_date"]), settings
    )


def check_extracts(
    archives: Mapping[str, DataFrame], shrink_threshold_percent: int = 80
) -> DataFrame:
    """Report volume, duplicates and unparseable quantities per source for every date found in any archive."""
    source_metrics = union_all(
        _compute_extract_metrics(archive).withColumn("origin", lit(source))
        for source, archive in archives.items()
    )
    # Replicate each metrics row for every source so that a missing extract gets a row of zeros.
    exploded = source_metrics.withColumn("source", explode(lit(list(archives))))
    metric_cols = ["row_count", "repeated_rows", "unreadable_rows", "qty_total"]
    extracts = exploded.groupBy("source", "snapshot_date").agg(
        *(
            total(name, col("origin") == col("source")).alias(name)
            for name in metric_cols
        )
    )
    row_count = col("row_count")
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_count = last(nullif(row_count, lit(0)), ignorenulls=True).over(
        preceding_window
    )
    has_shrunk = row_count * 100 < col("previous_rows") * shrink_threshold_percent
    status = first_match([(row_count == 0, "MISSING"), (has_shrunk, "SHRUNK")], "OK")
    return extracts.withColumn("previous_rows", previous_count).withColumn(
        "status", status
    )


def _compute_extract_metrics(archive: DataFrame) -> DataFrame:
    distinct_rows = archive.groupBy(*archive.columns).agg(count("*").alias("copies"))
    parsed = distinct_rows.select(
        "snapshot_date", "copies", parse_quantity("qty").alias("qty")
    )
    copies, qty = col("copies"), col("qty")
    metrics = alias_columns(
        row_count=F.sum(copies),
        repeated_rows=F.sum(copies - 1),
        unreadable_rows=total(copies, qty.isNull()),
        qty_total=total(qty * copies),
    )
    return parsed.groupBy("snapshot_date").agg(*metrics)


def compare_nights(
    erp_archive: DataFrame,
    wms_archive: DataFrame,
    nights: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the two-way comparison for each of the given nights in a single pass."""
    date_filter = is_in_dates("snapshot_date", nights)
    wms_rows = standardize_wms_archive(wms_archive.filter(date_filter), settings)
    erp_lines = with_configured_category(
        standardize_erp_archive(erp_archive.filter(date_filter)), settings
    )
    return compare(wms_rows, erp_lines, settings.regulated_depots, SNAPSHOT_KEY)


def with_night_index(df: DataFrame, nights: Sequence[date]) -> DataFrame:
    """Add ``night``, the index of the row's date in ``nights``, so that consecutive nights differ by one."""
    return df.withColumn("night", index_of_date("snapshot_date", nights))


def with_streak_id(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``streak``, a gaps-and-islands ID shared by rows with equal ``group_cols`` on consecutive nights."""
    return df.withColumn(
        "streak",
        col("night")
        - row_number().over(Window.partitionBy(*group_cols).orderBy("night")),
    )


def count_gap_changes(comparisons: DataFrame, nights: Sequence[date]) -> DataFrame:
    """Count the gaps opened, closed, changed and unchanged since the previous night, per night and category."""
    # Emit each gap twice: as the current value for its night and as the previous value for the next.
    gaps = with_night_index(filter_discrepancies(comparisons), nights).withColumn(
        "delay", explode(lit([0, 1]))
    )
    is_current = col("delay") == 0
    transitions = gaps.groupBy(
        *STOCK_KEY, (col("night") + col("delay")).alias("later_night")
    ).agg(
        *alias_columns(before=total("gap", ~is_current), after=total("gap", is_current))
    )
    before = col("before")
    after = col("after")
    night = col("later_night")
    metrics = alias_columns(
        opened=count_if(before == 0),
        closed=count_if(after == 0),
        changed=count_if((before != 0) & (after != 0) & (before != after)),
        unchanged=count_if(before == after),
        gross_gap=F.sum(F.abs(after)),
    )
    comparable = transitions.filter(night.between(1, len(nights) - 1))
    return comparable.groupBy(
        date_at_index(night, nights).alias("snapshot_date"), "category"
    ).agg(*metrics)


def gap_episodes(comparisons: DataFrame, nights: Sequence[date]) -> DataFrame:
    """Return each maximal run of consecutive nights on which a key has a non-zero gap of the same sign."""
    gaps = with_night_index(filter_discrepancies(comparisons), nights).withColumn(
        "is_surplus", col("gap") < 0
    )
    metrics = alias_columns(
        first_date=F.min("snapshot_date"),
        last_date=F.max("snapshot_date"),
        night_count=count("*").cast("int"),
        peak_gap=max_by("gap", F.abs("gap")),
        is_open=F.max("night") == len(nights) - 1,
    )
    group_cols = [*STOCK_KEY, "is_surplus"]
    return (
        with_streak_id(gaps, group_cols)
        .groupBy(*group_cols, "streak")
        .agg(*metrics)
        .drop("is_surplus", "streak")
    )


def filter_confirmed_surplus(
    comparisons: DataFrame,
    nights: Sequence[date],
    required_nights: int = CONFIRMATION_NIGHTS,
) -> DataFrame:
    """Return the rows whose ``surplus`` has persisted for ``required_nights`` consecutive nights.

    ``confirmed`` is the minimum surplus over those nights.
    """
    surpluses = with_night_index(comparisons.filter(col("status") == SURPLUS), nights)
    window = (
        Window.partitionBy(*STOCK_KEY)
        .orderBy("night")
        .rangeBetween(1 - required_nights, 0)
    )
    surplus = -col("gap")
    metrics = alias_columns(
        surplus=surplus,
        confirmed=F.min(surplus).over(window),
        held=count("*").over(window),
    )
    return (
        surpluses.select(*comparisons.columns, *metrics)
        .filter(col("held") == required_nights)
        .drop("held")
    )


def include_lookback_nights(
    target_nights: Sequence[date], nights: Sequence[date]
) -> list[date]:
    """Return the target nights plus the preceding nights needed to confirm their surpluses."""
    return [
        night
        for index, night in enumerate(nights)
        if set(nights[index : index + CONFIRMATION_NIGHTS]) & set(target_nights)
    ]


def aggregate_nightly_positions(
    erp_archive: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Sum ERP stock per position for each of the given dates."""
    lines = standardize_erp_archive(
        erp_archive.filter(is_in_dates("snapshot_date", dates))
    )
    return lines.groupBy("snapshot_date", *HISTORY_POSITION_KEY).agg(
        F.sum("qty_erp").alias("qty_erp")
    )


def build_stock_history(positions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build an SCD Type 2 history with one row per position and period of unchanged stock.

    ``valid_to`` is exclusive, and null for open periods.
    """
    group_cols = [*HISTORY_POSITION_KEY, "qty_erp"]
    validity_cols = alias_columns(
        valid_from=F.min("snapshot_date"),
        valid_to=date_at_index(F.max("night") + 1, dates),
    )
    periods = (
        with_streak_id(with_night_index(positions, dates), group_cols)
        .groupBy(*group_cols, "streak")
        .agg(*validity_cols)
    )
    return periods.select(*HISTORY_POSITION_KEY, "valid_from", "valid_to", "qty_erp")


def compute_history_changes(
    history: DataFrame, positions: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return the history periods closed or opened by a new snapshot of positions."""
    group_cols = [*HISTORY_POSITION_KEY, "qty_erp"]
    open_periods = history.filter(col("valid_to").isNull()).select(
        *group_cols, "valid_from"
    )
    grouped = union_all([open_periods, positions.select(*group_cols)]).groupBy(
        *group_cols
    )
    unmatched = grouped.agg(
        *alias_columns(since=F.max("valid_from"), sides=count("*"))
    ).filter(col("sides") == 1)
    open_since = col("since")
    change_date = date_literal(snapshot_date)
    validity_cols = alias_columns(
        valid_from=coalesce(open_since, change_date),
        valid_to=when(open_since.isNotNull(), change_date),
    )
    return unmatched.select(*HISTORY_POSITION_KEY, *validity_cols, "qty_erp")
