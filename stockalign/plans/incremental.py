"""Incrementally update the stored reconciliation from the change feeds, recomputing only affected SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockalign.functions.text import clean_text, resolve_sku
from stockalign.operators import extract
from stockalign.operators.classify import categorize_wms, with_configured_category
from stockalign.operators.reconcile import reconcile, reconciliation_schema
from stockalign.operators.relational import union_all
from stockalign.operators.standardize import standardize_erp, standardize_wms
from stockalign.plans.mirrors import ErpMirror, WmsMirror, read_rows_by_codes
from stockalign.schemas import STOCK_KEY
from stockalign.scratch import scratch_scope, materialize
from stockalign.session import run_concurrently, get_shuffle_partitions
from stockalign.settings import DEFAULT_SETTINGS, Settings
from stockalign.sources.batch_table import BatchTable
from stockalign.sources.parquet import Sources


class IncrementalReconciliation:
    """A reconciliation table backed by ERP and WMS mirrors. Aliases and item types are fixed at the initial load.

    Every table a batch reads is bucketed by item or SKU, so a small batch scans only a small part of it.
    """

    def __init__(
        self, sources: Sources, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        if any("sku" not in flow.match_on for flow in settings.flows):
            raise ValueError("only flows that match on sku can be refreshed sku by sku")
        settings.reject("the incremental reconciliation", "compares_flags")
        self.sources = sources
        self.settings = settings
        spark = sources.spark
        self.erp = ErpMirror(spark, base_dir)
        self.wms = WmsMirror(spark, base_dir, settings)
        self.by_item = BatchTable(
            spark,
            f"{base_dir}/item_lookup",
            extract.ITEM_LOOKUP_SCHEMA,
            bucket_by="item",
        )
        self.by_alias = BatchTable(
            spark,
            f"{base_dir}/alias_lookup",
            extract.ITEM_LOOKUP_SCHEMA,
            bucket_by="alias_sku",
        )
        schema = reconciliation_schema(settings.reconciled_depots, settings.flows)
        self.table = BatchTable(
            spark, f"{base_dir}/stock_reconciliation", schema, key=["sku"]
        )

    def create(self) -> None:
        """Load the initial stock and its reconciliation, unless they already exist."""
        if self.table.last_batch() is not None:
            return
        read_source = self.sources.read
        run_concurrently(
            self.sources.spark,
            lambda: self.erp.create(read_source("erp_location")),
            lambda: self.wms.create(read_source("wms_unit")),
            self._store_lookups,
        )
        self.table.create(
            self._reconcile(
                self.erp.positions(), self.by_item.read(), self.wms.balances()
            )
        )

    def next_batch(self) -> int:
        """Return the ID of the first uncommitted batch, where an interrupted job resumes."""
        return self.table.next_batch()

    def refresh(
        self, batch_id: int, changes_df: DataFrame, movements_df: DataFrame
    ) -> None:
        """Apply one batch from both feeds. Batch IDs start at 1, and already committed batches are skipped.

        The reconciliation is committed last, so an interrupted batch must be retried.
        """
        expected_batch_id = self.next_batch()
        if batch_id < expected_batch_id:
            return
        if batch_id > expected_batch_id:
            raise ValueError(
                f"batch {expected_batch_id} must be applied before batch {batch_id}"
            )
        run_concurrently(
            self.sources.spark,
            lambda: self.erp.merge(changes_df, batch_id),
            lambda: self.wms.merge(movements_df, batch_id),
        )
        with scratch_scope(self.sources.spark):
            skus_df = materialize(self._touched_skus(batch_id))
            items_df, balances_df = run_concurrently(
                self.sources.spark,
                lambda: materialize(self._possible_items(skus_df)),
                lambda: materialize(self.wms.balances(skus_df)),
            )
            # The balances drive the reconciliation, so false positives from the approximate item filter add no rows.
            positions_df = self.erp.positions(items_df, exact=False)
            lookup_df = read_rows_by_codes(self.by_item, items_df, exact=False)
            self.table.commit(
                batch_id,
                self._reconcile(positions_df, lookup_df, balances_df),
                retire=skus_df,
            )

    def read(self) -> DataFrame:
        """Read the reconciliation as of the last committed batch."""
        return self.table.read()

    def _store_lookups(self) -> None:
        read_source = self.sources.read
        self.by_item.create(
            extract.item_lookup(
                read_source("erp_alias"), read_source("erp_item"), self.settings
            )
        )
        self.by_alias.create(self.by_item.read().dropna(subset="alias_sku"))

    def _touched_skus(self, batch_id: int) -> DataFrame:
        changed_df = self.erp.changed_in(batch_id)
        items_df = (
            changed_df.select("item")
            .distinct()
            .join(self.by_item.read(near=changed_df), "item", "left")
        )
        erp_skus_df = items_df.select(resolve_sku("alias_sku", "item").alias("sku"))
        wms_skus_df = self.wms.changed_in(batch_id).select(
            clean_text("sku").alias("sku")
        )
        return union_all([erp_skus_df, wms_skus_df]).distinct()

    def _possible_items(self, skus_df: DataFrame) -> DataFrame:
        """Return the normalized item numbers that can resolve to the SKUs, via an alias or directly if unaliased."""
        return (
            read_rows_by_codes(self.by_alias, skus_df)
            .select(clean_text("item").alias("item"))
            .union(skus_df)
        )

    def _reconcile(
        self, positions_df: DataFrame, lookup_df: DataFrame, balances_df: DataFrame
    ) -> DataFrame:
        settings = self.settings
        enriched_df = extract.enrich_positions(
            extract.filter_included_depots(positions_df, settings), lookup_df
        )
        wms_df = categorize_wms(standardize_wms(balances_df), settings)
        erp_df = with_configured_category(standardize_erp(enriched_df), settings)
        # Both mirrors are pre-aggregated, so shuffle each once and reuse the partitioning for the aggregation and join.
        repartitioned_dfs = (
            df.repartition(get_shuffle_partitions(self.sources.spark), *STOCK_KEY)
            for df in (wms_df, erp_df)
        )
        return reconcile(
            *repartitioned_dfs,
            settings.reconciled_depots,
            settings.flows,
            in_place=True,
        )
