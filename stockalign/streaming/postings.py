"""Warehouse movements that the ERP posts late, never or more than once."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockalign.functions.times import to_micros, micros_between
from stockalign.operators.bloom import keys_of
from stockalign.operators.feeds import in_batch_id_range
from stockalign.operators.relational import join_on, alias_columns, union_all
from stockalign.schemas import (
    BOOKED_QUANTITY,
    LONG,
    TEXT,
    TIMESTAMP,
    columns,
    extend_schema,
)
from stockalign.sources.batch_table import BatchTable
from stockalign.streaming.job import StreamJob

_MOVEMENT_SCHEMA = columns(
    movement_id=LONG, sku=TEXT, logged_at=TIMESTAMP, qty=BOOKED_QUANTITY
)


class PostingExceptions(StreamJob):
    """Keeps the movements that do not have exactly one ERP change within ``tolerance`` of their logging.

    A stream-to-stream outer join would hold back the newest movements and drop late postings. Here a
    movement is listed as soon as it lacks a posting, and looked at again whenever one arrives.
    """

    name = "posting_exceptions"
    tolerance = timedelta(hours=1)

    def stream(self) -> DataFrame:
        changes = self.feed("erp_change").select(
            "change_id", "movement_id", "changed_at"
        )
        postings = changes.filter(col("movement_id").isNotNull()).dropDuplicates(
            ["change_id"]
        )
        return union_all(
            [
                self.movements().select(*_MOVEMENT_SCHEMA.names),
                postings.drop("change_id"),
            ]
        )

    @cached_property
    def arrivals(self) -> BatchTable:
        return self.table(
            "movements_and_postings",
            extend_schema(_MOVEMENT_SCHEMA, changed_at=TIMESTAMP),
        )

    @cached_property
    def result(self) -> BatchTable:
        schema = extend_schema(_MOVEMENT_SCHEMA, posting_count=LONG, status=TEXT)
        return self.table("posting_exceptions", schema, key=["movement_id"])

    def refresh(self, batch: int) -> None:
        arrived = self.arrivals.read_batch(batch)
        in_range = in_batch_id_range(arrived)
        named_in_batch = keys_of(arrived, ["movement_id"])

        def concerned(rows: DataFrame) -> DataFrame:
            return named_in_batch(rows.filter(in_range))

        events = union_all([arrived, self.arrivals.read(before=batch, only=concerned)])
        is_posting = col("changed_at").isNotNull()
        movements = events.filter(~is_posting).select(*_MOVEMENT_SCHEMA.names)
        exceptions = find_posting_exceptions(
            movements, events.filter(is_posting), self.tolerance
        )
        self.result.commit(batch, exceptions, retire=self.result.read(only=concerned))


def find_posting_exceptions(
    movements: DataFrame, postings: DataFrame, tolerance: timedelta
) -> DataFrame:
    """The distinct movements whose number of timely, distinct postings is not one."""
    # In an inner join, a movement that very many changes refer to can be split over several tasks.
    paired = join_on(
        postings.select("movement_id", "changed_at"), movements, ["movement_id"]
    )
    timely = paired.filter(
        F.abs(micros_between("logged_at", "changed_at")) <= to_micros(tolerance)
    )
    counted = union_all([movements, timely]).groupBy(*movements.columns)
    count = F.count("changed_at")
    figures = alias_columns(
        posting_count=count, status=when(count == 0, "UNPOSTED").otherwise("DOUBLE")
    )
    return counted.agg(*figures).filter(col("posting_count") != 1)
