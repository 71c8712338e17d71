"""Alerts for movements that take a warehouse balance below zero."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockalign.operators.bloom import roughly_keys_of
from stockalign.operators.feeds import time_lower_bound
from stockalign.operators.ordering import with_running_totals
from stockalign.operators.reconcile import sum_wms
from stockalign.operators.relational import join_on, alias_columns, union_all
from stockalign.plans.stock import Stock
from stockalign.schemas import STOCK_KEY, LONG, QUANTITY, TEXT, TIMESTAMP, columns
from stockalign.sources.batch_table import BatchTable
from stockalign.streaming.movements import MovementIngest

_ALERTS_SCHEMA = columns(
    movement_id=LONG,
    **dict.fromkeys(STOCK_KEY, TEXT),
    moved_at=TIMESTAMP,
    balance_before=QUANTITY,
    balance_after=QUANTITY,
)


class NegativeStockAlerts(MovementIngest):
    """Maintains one alert per movement that takes its key's balance from non-negative to negative.

    A late movement changes every subsequent balance for its key, so each key in a batch is replayed
    from its earliest new movement and its alerts from that point on are replaced. The opening balance
    is the current balance minus the replayed movements, which avoids reading older movements.
    """

    name = "negative_stock"

    @cached_property
    def result(self) -> BatchTable:
        return self.table("negative_stock_alerts", _ALERTS_SCHEMA, key=["movement_id"])

    @cached_property
    def balances(self) -> BatchTable:
        """Current balance per key, including all movements processed so far."""
        return self.table(
            "balances",
            columns(*STOCK_KEY, qty=QUANTITY),
            key=STOCK_KEY,
            bucket_by="sku",
        )

    def prepare(self) -> None:
        if self.balances.last_batch() is None:
            opening_balances = sum_wms(Stock(self.sources, self.settings).wms_stock)
            self.balances.create(opening_balances.withColumnRenamed("qty_wms", "qty"))

    def refresh(self, batch_id: int) -> None:
        self.balances.add_up(self.arrivals)
        batch_df = self.arrivals.read_batch(batch_id)
        replay_starts = batch_df.groupBy(*STOCK_KEY).agg(
            F.min("moved_at").alias("replay_from")
        )
        in_replay_range = col("moved_at") >= col("replay_from")
        key_prefilter = roughly_keys_of(batch_df, STOCK_KEY)

        movements = self.arrivals.read().select(
            *STOCK_KEY, "moved_at", "movement_id", "qty"
        )
        recent_movements = movements.filter(
            col("moved_at") >= time_lower_bound(batch_df, "moved_at")
        )
        replayed = (
            join_on(key_prefilter(recent_movements), replay_starts, STOCK_KEY)
            .filter(in_replay_range)
            .drop("replay_from")
        )
        # Each key's opening balance is a single entry with a null timestamp, so it sorts first.
        opening_entries = union_all(
            [
                self.balances.read_batch(batch_id),
                replayed.select(*STOCK_KEY, (-col("qty")).alias("qty")),
            ]
        )
        entries = union_all(
            [
                replayed,
                opening_entries.groupBy(*STOCK_KEY).agg(F.sum("qty").alias("qty")),
            ]
        )

        stale_alerts = join_on(
            self.result.read(only=key_prefilter), replay_starts, STOCK_KEY
        ).filter(in_replay_range)
        self.result.commit(
            batch_id, find_negative_balance_crossings(entries), retire=stale_alerts
        )


def find_negative_balance_crossings(entries: DataFrame) -> DataFrame:
    """Return movements that turn their key's balance negative. A null ``movement_id`` marks an opening balance."""
    running_balances = with_running_totals(
        entries, STOCK_KEY, ["moved_at", "movement_id"], balance=col("qty")
    )
    before = col("balance") - col("qty")
    after = col("balance")
    crossings = running_balances.filter(
        col("movement_id").isNotNull() & (before >= 0) & (after < 0)
    )
    return crossings.select(
        "movement_id",
        *STOCK_KEY,
        "moved_at",
        *alias_columns(balance_before=before, balance_after=after),
    )
