"""Lazy views of the current stock, for read-only reports."""

from __future__ import annotations

from copy import copy
from functools import cached_property, partial

from pyspark.sql import DataFrame

from stockalign.operators import extract
from stockalign.operators.classify import (
    categorize_wms,
    flag_erp,
    with_configured_category,
)
from stockalign.operators.compare import compare
from stockalign.operators.reconcile import reconcile
from stockalign.operators.regulate import regulate, build_regulation_input
from stockalign.operators.standardize import standardize_erp, standardize_wms
from stockalign.scratch import checkpoint_eagerly
from stockalign.session import run_concurrently
from stockalign.settings import DEFAULT_SETTINGS, Settings
from stockalign.sources.parquet import Sources


class Stock:
    """ERP and WMS stock at each alignment stage, derived lazily from the source tables."""

    def __init__(self, sources: Sources, settings: Settings = DEFAULT_SETTINGS) -> None:
        self.sources = sources
        self.settings = settings

    @cached_property
    def erp_extract(self) -> DataFrame:
        """The raw ERP extract."""
        read_tasks = [
            partial(self.sources.read, table)
            for table in ("erp_location", "erp_alias", "erp_item")
        ]
        locations_df, aliases_df, items_df = run_concurrently(
            self.sources.spark, *read_tasks
        )
        return extract.extract_erp_stock(
            locations_df, aliases_df, items_df, self.settings
        )

    @cached_property
    def wms_extract(self) -> DataFrame:
        """The raw WMS extract."""
        return extract.extract_wms_stock(self.sources.read("wms_unit"), self.settings)

    @cached_property
    def purchase_orders(self) -> DataFrame:
        """The purchase orders destined for the configured order depot."""
        return extract.extract_purchase_orders(
            self.sources.read("erp_po"), self.settings
        )

    @property
    def located_erp_lines(self) -> DataFrame:
        """The standardized ERP lines, using the location as the category."""
        return standardize_erp(self.erp_extract)

    @cached_property
    def erp_lines(self) -> DataFrame:
        """The standardized ERP lines with the configured category."""
        return with_configured_category(self.located_erp_lines, self.settings)

    @cached_property
    def wms_rows(self) -> DataFrame:
        """The standardized, categorized WMS rows, one per site and raw source key."""
        return categorize_wms(standardize_wms(self.wms_extract), self.settings)

    @cached_property
    def wms_stock(self) -> DataFrame:
        """The stock in ``wms_rows`` without pre-aggregation, which saves a shuffle when aggregating downstream."""
        units_df = extract.filter_on_hand(self.sources.read("wms_unit"), self.settings)
        return categorize_wms(standardize_wms(units_df), self.settings)

    @property
    def flagged_erp_lines(self) -> DataFrame:
        """The ERP lines with the depot and purchase order flags."""
        return flag_erp(self.erp_lines, self.purchase_orders, self.settings)

    @property
    def reconciliation(self) -> DataFrame:
        """The reconciliation for the configured flows."""
        erp_df = (
            self.flagged_erp_lines if self.settings.compares_flags else self.erp_lines
        )
        return reconcile(
            self.wms_rows, erp_df, self.settings.reconciled_depots, self.settings.flows
        )

    @property
    def regulated_erp_lines(self) -> DataFrame:
        """The ERP lines with all columns required by the withdrawal rules."""
        return self.flagged_erp_lines if self.settings.needs_flags else self.erp_lines

    @property
    def key_reconciliation(self) -> DataFrame:
        """The reconciliation used as regulation input: by default per key and item type, over the regulated depots."""
        return build_regulation_input(
            self.wms_stock, self.regulated_erp_lines, self.settings
        )

    @property
    def regulation(self) -> DataFrame:
        """The quantities to withdraw per depot."""
        return regulate(self.key_reconciliation, self.settings.regulation_rules)

    @property
    def comparison(self) -> DataFrame:
        """The two-way comparison over the regulated depots."""
        return compare(self.wms_stock, self.erp_lines, self.settings.regulated_depots)

    def with_erp_pinned(self) -> Stock:
        """Return a copy with the ERP lines eagerly checkpointed, for reports that read them repeatedly."""
        stock = copy(self)
        stock.erp_lines = checkpoint_eagerly(self.erp_lines)
        return stock

    def with_both_pinned(self) -> Stock:
        """Return a copy with both the ERP lines and the WMS rows eagerly checkpointed."""
        stock = copy(self)
        stock.erp_lines, stock.wms_rows = run_concurrently(
            self.sources.spark,
            lambda: checkpoint_eagerly(self.erp_lines),
            lambda: checkpoint_eagerly(self.wms_rows),
        )
        stock.wms_stock = stock.wms_rows
        return stock
