"""Mirror tables of ERP and WMS stock, kept in sync from their change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from stockalign.functions.quantities import coalesce_zero
from stockalign.functions.text import clean_text
from stockalign.operators.bloom import keys_of, roughly_keys_of
from stockalign.operators.extract import filter_on_hand, sum_holdings, sum_positions
from stockalign.operators.feeds import (
    deduplicate_movements,
    get_latest_changes,
    in_batch_id_range,
)
from stockalign.operators.relational import join_on
from stockalign.schemas import (
    BOOLEAN,
    HOLDING_KEY,
    LONG,
    POSITION_KEY,
    QUANTITY,
    TIMESTAMP,
    columns,
)
from stockalign.settings import DEFAULT_SETTINGS, Settings
from stockalign.sources.batch_table import BatchTable

_POSITIONS_SCHEMA = columns(
    *POSITION_KEY,
    qty=QUANTITY,
    changed_at=TIMESTAMP,
    change_id=LONG,
    is_deleted=BOOLEAN,
)
_BALANCES_SCHEMA = columns(
    *HOLDING_KEY, opening_qty=QUANTITY, movement_count=LONG, qty=QUANTITY
)
_APPLIED_MOVEMENTS_SCHEMA = columns(
    *HOLDING_KEY, movement_id=LONG, movement_count=LONG, qty=QUANTITY
)


def read_rows_by_codes(
    table: BatchTable, codes_df: DataFrame | None, exact: bool = True
) -> DataFrame:
    """Read rows whose normalized ``bucket_by`` value is in the single-column ``codes_df``, or all rows if ``None``.

    With ``exact=False``, the filter avoids a shuffle but may return a few false positives.
    """
    if codes_df is None:
        return table.read()
    key_filter = (keys_of if exact else roughly_keys_of)(
        codes_df.toDF("code"), ["code"]
    )
    return table.read(
        only=lambda df: key_filter(df.withColumn("code", clean_text(table.bucket_by))),
        near=codes_df.toDF(table.bucket_by),
    )


class ErpMirror:
    """Mirror of the ERP positions, keyed by raw source codes.

    Each position records its latest change, with deletes kept as tombstones. Out-of-order and
    duplicate changes are therefore detected as stale, whichever batch they arrive in.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = BatchTable(
            spark,
            f"{base_dir}/erp_positions",
            _POSITIONS_SCHEMA,
            key=POSITION_KEY,
            bucket_by="item",
        )

    def create(self, locations_df: DataFrame) -> None:
        """Load the initial positions, unless the table already exists."""
        cdc_defaults = {
            "changed_at": lit(None),
            "change_id": lit(None),
            "is_deleted": lit(False),
        }
        positions_df = sum_positions(locations_df).withColumns(
            {"qty": coalesce_zero("qty"), **cdc_defaults}
        )
        self.table.create(positions_df, rebalance=False)

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply inserts, updates and deletes as ``batch_id``, which defaults to the next batch."""
        batch_id = batch_id or self.table.next_batch()
        version = struct("changed_at", "change_id")
        stored_df = self.table.read(
            only=roughly_keys_of(changes_df, POSITION_KEY), near=changes_df
        )
        stored_versions_df = stored_df.filter(col("change_id").isNotNull()).select(
            *POSITION_KEY, version.alias("known")
        )
        incoming_df = join_on(
            get_latest_changes(changes_df), stored_versions_df, POSITION_KEY, "left"
        )
        self.table.commit(
            batch_id,
            incoming_df.filter(col("known").isNull() | (version > col("known"))),
            rebalance=False,
        )

    def positions(
        self, items_df: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Return non-deleted positions with their last change time, optionally filtered by normalized item number."""
        return (
            read_rows_by_codes(self.table, items_df, exact)
            .filter("NOT is_deleted")
            .select(*POSITION_KEY, "qty", "changed_at")
        )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the positions changed by a batch, with their new ``qty`` or ``is_deleted``."""
        return self.table.read_batch(batch_id)

    def replaced_in(self, batch_id: int) -> DataFrame:
        """Return the previous version of each position changed by a batch, if the position existed."""
        return self.table.look_up(self.changed_in(batch_id), before=batch_id).filter(
            "NOT is_deleted"
        )


class WmsMirror:
    """Mirror of the WMS on-hand balances, keyed by raw source codes, with a journal of applied movements."""

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.settings = settings
        self.table = BatchTable(
            spark,
            f"{base_dir}/wms_balances",
            _BALANCES_SCHEMA,
            key=HOLDING_KEY,
            bucket_by="sku",
        )
        self.journal = BatchTable(
            spark, f"{base_dir}/wms_applied_movements", _APPLIED_MOVEMENTS_SCHEMA
        )

    def create(self, units_df: DataFrame) -> None:
        """Load the opening balances, unless the table already exists."""
        opening_cols = {
            "opening_qty": coalesce_zero("qty"),
            "movement_count": lit(0),
            "qty": coalesce_zero("qty"),
        }
        self.table.create(
            sum_holdings(filter_on_hand(units_df, self.settings)).withColumns(
                opening_cols
            ),
            rebalance=False,
        )

    def merge(self, movements_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply movements not yet in the journal as ``batch_id``, which defaults to the next batch."""
        self.table.add_up(self.journal)
        batch_id = batch_id or self.table.next_batch()
        applied_df = self.journal.read().filter(in_batch_id_range(movements_df))
        new_movements_df = deduplicate_movements(movements_df, self.settings).join(
            applied_df, "movement_id", "left_anti"
        )
        self.journal.commit(
            batch_id, new_movements_df.withColumn("movement_count", lit(1))
        )
        self.table.add_up(self.journal)

    def balances(self, skus_df: DataFrame | None = None) -> DataFrame:
        """Return opening and current quantity and movement count per holding, optionally filtered by normalized SKU."""
        return read_rows_by_codes(self.table, skus_df)

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the balances changed by a batch."""
        return self.table.read_batch(batch_id)
