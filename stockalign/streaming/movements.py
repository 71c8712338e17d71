"""Streaming jobs that consume only the WMS movement feed."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from stockalign.functions.quantities import total
from stockalign.functions.times import to_micros, micros_between, period_start
from stockalign.operators.bloom import roughly_keys_of
from stockalign.operators.feeds import MOVEMENTS_SCHEMA, time_lower_bound
from stockalign.operators.relational import join_on, alias_columns, union_all
from stockalign.schemas import LONG, QUANTITY, TEXT, TIMESTAMP, columns
from stockalign.sources.batch_table import BatchTable
from stockalign.streaming.job import StreamJob

_HOURLY_FLOWS_SCHEMA = columns(
    hour_start=TIMESTAMP,
    site=TEXT,
    category=TEXT,
    movement_count=LONG,
    late_count=LONG,
    qty_in=QUANTITY,
    qty_out=QUANTITY,
)

_SESSION_KEY = ("site", "sku")
_SESSIONS_SCHEMA = columns(
    *_SESSION_KEY,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    movement_count=LONG,
    net_qty=QUANTITY,
)


class MovementIngest(StreamJob):
    """Appends cleaned, categorized movements to a table exactly once."""

    name = "movement_ingest"

    def stream(self) -> DataFrame:
        return self.movements()

    @cached_property
    def arrivals(self) -> BatchTable:
        return self.table("movements", MOVEMENTS_SCHEMA)


class HourlyFlows(StreamJob):
    """Maintains inbound and outbound totals per UTC hour, site and category, including late-arriving movements."""

    name = "hourly_flows"
    output_mode = "update"

    def stream(self) -> DataFrame:
        qty = col("qty")
        agg_exprs = alias_columns(
            movement_count=count("*"),
            late_count=count_if("is_late"),
            qty_in=total(qty, qty > 0),
            qty_out=total(-qty, qty < 0),
        )
        hour_start = period_start("moved_at", timedelta(hours=1)).alias("hour_start")
        return self.movements().groupBy(hour_start, "site", "category").agg(*agg_exprs)

    @cached_property
    def arrivals(self) -> BatchTable:
        return self.table(
            "hourly_flows", _HOURLY_FLOWS_SCHEMA, key=["hour_start", "site", "category"]
        )


class ActivitySessions(MovementIngest):
    """Sessionizes movements by site and SKU, starting a new session after a gap longer than ``pause``.

    Spark's session windows drop events older than the watermark. This job instead merges a late
    movement with the adjacent stored sessions, so it can extend a session or bridge two.
    """

    name = "busy_periods"
    pause = timedelta(minutes=30)

    @cached_property
    def result(self) -> BatchTable:
        return self.table(
            "busy_periods", _SESSIONS_SCHEMA, key=[*_SESSION_KEY, "started_at"]
        )

    def refresh(self, batch_id: int) -> None:
        movements = self.arrivals.read_batch(batch_id)
        time_bounds = movements.groupBy(*_SESSION_KEY).agg(
            *alias_columns(first=F.min("moved_at"), last=F.max("moved_at"))
        )
        gap_micros = greatest(
            micros_between("ended_at", "first"), micros_between("last", "started_at")
        )
        stored_sessions = self.result.read(
            only=roughly_keys_of(movements, _SESSION_KEY)
        )
        stored_sessions = stored_sessions.filter(
            col("ended_at") >= time_lower_bound(movements, "moved_at", less=self.pause)
        )
        affected_sessions = join_on(stored_sessions, time_bounds, _SESSION_KEY).filter(
            gap_micros <= to_micros(self.pause)
        )
        partial_sessions = union_all(
            [
                affected_sessions.select(*_SESSIONS_SCHEMA.names),
                aggregate_partial_sessions(movements, self.pause),
            ]
        )
        self.result.commit(
            batch_id,
            merge_sessions(partial_sessions, self.pause),
            retire=affected_sessions,
        )


def aggregate_partial_sessions(
    movements: DataFrame, gap_duration: timedelta
) -> DataFrame:
    """Pre-aggregate movements by site, SKU and tumbling window of length ``gap_duration``.

    A window is too short to contain a session gap, so each group belongs to a single session. This
    bounds the row count by the time span, even for a hot SKU.
    """
    agg_exprs = alias_columns(
        started_at=F.min("moved_at"),
        ended_at=F.max("moved_at"),
        movement_count=count("*"),
        net_qty=F.sum("qty"),
    )
    return (
        movements.groupBy(*_SESSION_KEY, period_start("moved_at", gap_duration))
        .agg(*agg_exprs)
        .select(*_SESSIONS_SCHEMA.names)
    )


def merge_sessions(partial_sessions: DataFrame, gap_duration: timedelta) -> DataFrame:
    """Merge partial sessions per site and SKU that overlap or are at most ``gap_duration`` apart."""
    window = Window.partitionBy(*_SESSION_KEY).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "follows_break",
        micros_between(prev_max_end, "started_at") > to_micros(gap_duration),
    )
    sessionized = flagged.withColumn("period", count_if("follows_break").over(window))
    agg_exprs = alias_columns(
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        movement_count=F.sum("movement_count"),
        net_qty=F.sum("net_qty"),
    )
    return sessionized.groupBy(*_SESSION_KEY, "period").agg(*agg_exprs).drop("period")
