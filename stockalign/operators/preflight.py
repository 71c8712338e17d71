"""Pre-load checks that validate an update file against changes made since its stock snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from stockalign.functions.labels import first_match
from stockalign.functions.quantities import total
from stockalign.operators.feeds import get_latest_changes
from stockalign.operators.relational import alias_columns, anti_join, union_all
from stockalign.operators.standardize import clean_positions
from stockalign.schemas import POSITION_KEY


def to_withdrawals(records: DataFrame) -> DataFrame:
    """Map each update record to its position key and the units ``withdrawn``."""
    return records.select(
        alias_columns(
            item=col("ITNO"),
            depot=col("WHLO"),
            loc=col("WHSL"),
            lot=nullif("BANO", lit("")),
            withdrawn=col("STQI"),
        )
    )


def compare_update_files(old_records: DataFrame, new_records: DataFrame) -> DataFrame:
    """Compare the units two files withdraw per position, labelling each NEW, DROPPED, CHANGED or SAME."""
    before_col = "units_before"
    after_col = "units_after"
    files = {before_col: old_records, after_col: new_records}
    combined = union_all(
        to_withdrawals(records).withColumnRenamed("withdrawn", name)
        for name, records in files.items()
    )
    cases = [(count(before_col) == 0, "NEW"), (count(after_col) == 0, "DROPPED")]
    status = first_match(
        [*cases, (total(before_col) != total(after_col), "CHANGED")], "SAME"
    )
    metrics = alias_columns(
        units_before=total(before_col), units_after=total(after_col), status=status
    )
    return combined.groupBy("depot", "item", "loc", "lot").agg(*metrics)


def find_stale_withdrawals(
    records: DataFrame, locations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the file's positions whose ERP stock has changed since the withdrawal was computed.

    ``status`` is ``GONE`` for a deleted position, ``OVERDRAWN`` if the withdrawal exceeds the remaining
    stock, and ``CHANGED`` otherwise.
    """
    latest_changes = get_latest_changes(changes)
    current_locations = union_all(
        [
            anti_join(locations, changes, POSITION_KEY),
            latest_changes.filter("NOT is_deleted"),
        ]
    )
    combined = union_all(
        [
            to_withdrawals(records),
            clean_positions(locations).withColumnRenamed("qty", "qty_then"),
            clean_positions(current_locations).withColumnRenamed("qty", "qty_now"),
        ]
    )
    qty_cols = ("withdrawn", "qty_then", "qty_now")
    positions = combined.groupBy(*POSITION_KEY).agg(
        *(F.sum(name).alias(name) for name in qty_cols)
    )
    withdrawn, snapshot_qty, current_qty = map(col, qty_cols)
    status = first_match(
        [(current_qty.isNull(), "GONE"), (current_qty < withdrawn, "OVERDRAWN")],
        "CHANGED",
    )
    return positions.filter(
        (withdrawn > 0) & ~current_qty.eqNullSafe(snapshot_qty)
    ).withColumn("status", status)


def double_withdrawals(records: DataFrame, valid_uploads: DataFrame) -> DataFrame:
    """Return positions that both the update file and manual uploads withdraw from, risking a double write-off.

    Lines are deduplicated within each manual file, as they are when that file is posted.
    """
    manual_withdrawals = (
        valid_uploads.filter(col("units") > 0)
        .select(*POSITION_KEY, "file_name", "units")
        .distinct()
    )
    metrics = alias_columns(
        withdrawn=F.sum("withdrawn"),
        manual_units=F.sum("units"),
        manual_files=count_distinct("file_name"),
    )
    positions = (
        union_all([to_withdrawals(records), manual_withdrawals])
        .groupBy(*POSITION_KEY)
        .agg(*metrics)
    )
    return positions.filter((col("withdrawn") > 0) & (col("manual_files") > 0))
