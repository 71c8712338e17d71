"""Reports for manually auditing a stored run, using only its output tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct

from stockalign.functions.quantities import total
from stockalign.operators import audit
from stockalign.operators.relational import create_literal_df, alias_columns, union_all
from stockalign.plans.alignment import StoredRun
from stockalign.schemas import stock_column
from stockalign.settings import DEFAULT_SETTINGS, Settings


class RunAudit:
    """Audit views over the run stored in ``base_dir`` with the given settings.

    Reads no source tables and writes nothing. Raises ``MissingTableError`` if a table is missing,
    incomplete or stale, and ``ValueError`` if it was written for different depots.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        run = StoredRun(spark, base_dir, settings)
        self.depots = settings.regulated_depots
        self.erp_lines = run.read("erp_preprocessing")
        self.wms_rows = run.read("wms_preprocessing")
        self.reconciliation = run.read("stock_reconciliation")

    def reports(
        self, lot: str | None, sku: str | None, depot: str = "400"
    ) -> dict[str, DataFrame]:
        """Return all audit views by name. If ``lot`` or ``sku`` is ``None``, its trace is empty."""
        detail_df = audit.match_detail(self.wms_rows, self.erp_lines, self.depots)
        return {
            "audit_match_detail": detail_df,
            "audit_depot_nonzero": audit.filter_by_depot(detail_df, depot),
            "audit_erp_only_keys": audit.erp_only_keys(
                self.wms_rows, self.erp_lines, self.depots
            ),
            "lots_missing_in_wms": audit.lots_missing_in_wms(
                self.erp_lines, self.wms_rows
            ),
            "trace_lot": self.trace_lot(lot),
            "trace_sku": self.trace_sku(sku),
        }

    def trace_lot(self, lot: str | None) -> DataFrame:
        """Trace one lot across the run's tables."""
        return audit.trace_lot(
            lot, self.erp_lines, self.wms_rows, self.reconciliation, self.depots
        )

    def trace_sku(self, sku: str | None) -> DataFrame:
        """Trace one SKU across the run's tables."""
        return audit.trace_sku(
            sku, self.erp_lines, self.wms_rows, self.reconciliation, self.depots
        )

    def worst_lot(self) -> tuple[str | None, str | None]:
        """Return the lot and SKU of the lot-tracked row with the lowest gap, as a starting point for an audit."""
        min_gap_df = self.reconciliation.dropna(subset="lot").agg(
            F.min(struct("gap", "sku", "lot")).alias("worst")
        )
        return tuple(min_gap_df.select("worst.lot", "worst.sku").first())


def summarize_reports(
    reports: Mapping[str, DataFrame], depot: str = "400"
) -> DataFrame:
    """Return row, SKU and lot counts plus WMS and depot stock totals per report. Missing columns yield 0."""
    combined_df = union_all(
        df.withColumns({"report": lit(name), "one": lit(1)})
        for name, df in reports.items()
    )
    count_exprs = alias_columns(
        row_count=count("one"),
        sku_count=count_distinct("sku"),
        lot_count=count_distinct("lot"),
    )
    sum_exprs = [total(name).alias(name) for name in ("qty_wms", stock_column(depot))]
    report_names_df = create_literal_df(
        combined_df.sparkSession, ["report"], zip(reports)
    )
    return (
        union_all([combined_df, report_names_df])
        .groupBy("report")
        .agg(*count_exprs, *sum_exprs)
    )
