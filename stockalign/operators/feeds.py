"""Process the ERP and WMS change feeds. Delivery is at-least-once and may be out of order."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from stockalign.functions.quantities import coalesce_zero
from stockalign.functions.text import clean_text
from stockalign.functions.times import date_array, to_micros, micros_between, utc_date
from stockalign.operators.classify import categorize_wms
from stockalign.operators.extract import filter_on_hand
from stockalign.operators.relational import alias_columns
from stockalign.operators.standardize import standardize_wms
from stockalign.schemas import (
    BOOKED_QUANTITY,
    BOOLEAN,
    LONG,
    POSITION_KEY,
    TEXT,
    TIMESTAMP,
    columns,
)
from stockalign.settings import DEFAULT_SETTINGS, Settings

# A movement is late if the WMS logged it more than this long after its event time.
LATE_AFTER = timedelta(hours=6)

MOVEMENTS_SCHEMA = columns(
    movement_id=LONG,
    moved_at=TIMESTAMP,
    logged_at=TIMESTAMP,
    **dict.fromkeys(["site", "sku", "lot", "quality", "category"], TEXT),
    qty=BOOKED_QUANTITY,
    is_late=BOOLEAN,
)


def deduplicate_movements(
    feed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the raw on-hand stock movements, deduplicated by ``movement_id``. The feed may be a stream."""
    return filter_on_hand(feed, settings).dropDuplicates(["movement_id"])


def clean_movements(
    feed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate movements, standardize their codes, and add ``category`` and ``is_late``."""
    is_late = micros_between("moved_at", "logged_at") > to_micros(LATE_AFTER)
    passthrough_cols = [
        "movement_id",
        "moved_at",
        "logged_at",
        *alias_columns(site=clean_text("site"), is_late=is_late),
    ]
    movements = categorize_wms(
        standardize_wms(deduplicate_movements(feed, settings), passthrough_cols),
        settings,
    )
    return movements.withColumnRenamed("qty_wms", "qty").select(*MOVEMENTS_SCHEMA.names)


def in_batch_id_range(batch: DataFrame) -> Column:
    """Build a predicate on the batch's ``movement_id`` range, so that Parquet pushdown skips most of a journal."""
    return col("movement_id").between(
        *batch.agg(F.min("movement_id"), F.max("movement_id")).first()
    )


def time_lower_bound(
    batch: DataFrame, time_column: str, less: timedelta = timedelta(0)
) -> Column:
    """Return the batch's earliest timestamp minus ``less`` as a literal, so that Parquet pushdown skips older rows."""
    return timestamp_micros(
        lit(
            batch.agg(coalesce_zero(F.min(unix_micros(time_column)))).first()[0]
            - to_micros(less)
        )
    )


def split_by_time(
    backlog: DataFrame, time_column: str, num_splits: int
) -> list[DataFrame]:
    """Split a backlog into consecutive, equal-length time ranges; every row falls in exactly one."""
    if num_splits < 1:
        raise ValueError(f"a backlog needs at least one part, not {num_splits}")
    epoch_micros = unix_micros(time_column)
    min_micros, max_micros = backlog.agg(
        coalesce_zero(F.min(epoch_micros)), coalesce_zero(F.max(epoch_micros))
    ).first()
    bounds = [
        timestamp_micros(
            lit(min_micros + (max_micros + 1 - min_micros) * index // num_splits)
        )
        for index in range(num_splits + 1)
    ]
    timestamp = col(time_column)
    return [
        backlog.filter((timestamp >= start) & (timestamp < end))
        for start, end in pairwise(bounds)
    ]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each position's latest change, by commit time and then change ID, with ``qty`` and ``is_deleted``."""
    state_cols = alias_columns(
        qty=coalesce_zero("qty"), is_deleted=col("op").eqNullSafe("D")
    )
    latest_change = F.max(struct("changed_at", "change_id", *state_cols)).alias("last")
    return (
        changes.groupBy(*POSITION_KEY)
        .agg(latest_change)
        .select(*POSITION_KEY, "last.*")
    )


def compute_in_flight_stock(
    feed: DataFrame, changes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the stock moved but not yet posted as of midnight UTC, per business day, SKU and category.

    Movements with the same in-flight date range are aggregated before being exploded to one row per day.
    """
    moved_on = utc_date("moved_at")
    business_days = filter_on_hand(feed, settings).agg(collect_set(moved_on)).first()[0]
    postings = changes.filter(col("movement_id").isNotNull()).groupBy("movement_id")
    posting_dates = postings.agg(utc_date(F.min("changed_at")).alias("posted_on"))

    def is_unposted_on(day: Column) -> Column:
        return col("posted_on").isNull() | (col("posted_on") > day)

    in_flight = (
        clean_movements(feed, settings)
        .join(posting_dates, "movement_id", "left")
        .filter(is_unposted_on(moved_on))
    )
    per_date_range = in_flight.groupBy(
        "sku", "category", moved_on.alias("moved_on"), "posted_on"
    ).agg(
        *alias_columns(movements=count("*"), qty=F.sum("qty"), oldest=F.min("moved_at"))
    )
    in_flight_days = F.filter(
        date_array(business_days),
        lambda day: (day >= col("moved_on")) & is_unposted_on(day),
    )
    agg_exprs = alias_columns(
        movement_count=F.sum("movements"),
        net_qty=F.sum("qty"),
        oldest_moved_at=F.min("oldest"),
    )
    return (
        per_date_range.withColumn("business_day", explode(in_flight_days))
        .groupBy("business_day", "sku", "category")
        .agg(*agg_exprs)
    )
