"""Incrementally maintain open ERP/WMS discrepancies from both change feeds."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from stockalign import schemas
from stockalign.operators import compare, extract
from stockalign.operators.classify import with_configured_category
from stockalign.operators.feeds import MOVEMENTS_SCHEMA
from stockalign.operators.standardize import standardize_erp
from stockalign.plans.mirrors import ErpMirror
from stockalign.plans.stock import Stock
from stockalign.schemas import STOCK_KEY, columns
from stockalign.session import run_concurrently
from stockalign.sources.batch_table import BatchTable
from stockalign.streaming.job import StreamJob, multiplex_streams, select_stream_rows


class LiveGaps(StreamJob):
    """Maintains the stock keys with a non-zero discrepancy in the two-way comparison.

    Totals are updated with deltas and never recomputed from source rows. A movement adds its quantity
    to the key's total, and an ERP change subtracts the position's old balance and adds the new one.
    Aliases and item types are fixed at the initial load.
    """

    name = "live_gaps"

    def stream(self) -> DataFrame:
        return multiplex_streams(
            change=self.feed("erp_change"), movement=self.movements()
        )

    @cached_property
    def arrivals(self) -> BatchTable:
        return self.table(
            "feeds",
            columns(
                change=schemas.SOURCE_SCHEMAS["erp_change"], movement=MOVEMENTS_SCHEMA
            ),
        )

    @cached_property
    def result(self) -> BatchTable:
        return self.table("open_gaps", compare.COMPARISON_SCHEMA, key=STOCK_KEY)

    @cached_property
    def erp(self) -> ErpMirror:
        """Mirror of the ERP positions, used to look up the balance before each change."""
        return ErpMirror(self.spark, self.folder)

    @cached_property
    def lookup(self) -> BatchTable:
        """Lookup table of item aliases and types."""
        return self.table("item_lookup", extract.ITEM_LOOKUP_SCHEMA, bucket_by="item")

    @cached_property
    def tallies(self) -> BatchTable:
        """ERP and WMS totals for every key, including keys with no discrepancy."""
        return self.table(
            "tallies", compare.TOTALS_SCHEMA, key=STOCK_KEY, bucket_by="sku"
        )

    @cached_property
    def journal(self) -> BatchTable:
        """Per-batch deltas applied to the totals."""
        return self.table("tally_journal", compare.TOTALS_SCHEMA)

    def prepare(self) -> None:
        if self.result.last_batch() is not None:
            return
        read = self.sources.read
        run_concurrently(
            self.spark,
            lambda: self.erp.create(read("erp_location")),
            lambda: self.lookup.create(
                extract.item_lookup(read("erp_alias"), read("erp_item"), self.settings)
            ),
        )
        wms_totals = compare.aggregate_wms_totals(
            Stock(self.sources, self.settings).wms_stock
        )
        self.tallies.create(
            compare.combine_totals(
                [
                    wms_totals,
                    self._erp_tallies(self.erp.positions(), self.lookup.read()),
                ]
            )
        )
        self.result.create(
            compare.filter_discrepancies(compare.with_status(self.tallies.read()))
        )

    def refresh(self, batch_id: int) -> None:
        batch_df = self.arrivals.read_batch(batch_id)
        self.erp.merge(select_stream_rows("change", batch_df), batch_id)
        lookup = self.lookup.read(near=self.erp.changed_in(batch_id))
        deltas = [
            compare.aggregate_wms_totals(
                select_stream_rows("movement", batch_df).withColumnRenamed(
                    "qty", "qty_wms"
                )
            ),
            self._erp_tallies(self.erp.replaced_in(batch_id), lookup, sign=-1),
            self._erp_tallies(
                self.erp.changed_in(batch_id).filter("NOT is_deleted"), lookup
            ),
        ]
        self.journal.commit(batch_id, compare.combine_totals(deltas))
        self.tallies.add_up(self.journal)
        updated_totals = self.tallies.read_batch(batch_id)
        self.result.commit(
            batch_id,
            compare.filter_discrepancies(compare.with_status(updated_totals)),
            retire=updated_totals,
        )

    def _erp_tallies(
        self, positions: DataFrame, lookup: DataFrame, sign: int = 1
    ) -> DataFrame:
        included = extract.filter_included_depots(positions, self.settings)
        lines = with_configured_category(
            standardize_erp(extract.enrich_positions(included, lookup)), self.settings
        )
        return compare.aggregate_erp_totals(
            lines, self.settings.regulated_depots, sign=sign
        )
