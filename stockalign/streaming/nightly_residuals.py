"""Compute nightly residuals as ERP and WMS snapshots arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockalign import schemas
from stockalign.functions.times import is_in_dates
from stockalign.operators.classify import with_configured_category
from stockalign.operators.nightly import (
    SNAPSHOT_KEY,
    get_archive_dates,
    standardize_erp_archive,
    standardize_wms_archive,
)
from stockalign.operators.reconcile import to_residuals
from stockalign.operators.relational import anti_join, union_all
from stockalign.schemas import BOOLEAN, DATE, columns, extend_schema
from stockalign.sources.batch_table import BatchTable
from stockalign.streaming.job import StreamJob

_DATE_KEY = ("snapshot_date",)


class NightlyResiduals(StreamJob):
    """Maintains the archived ERP lines that have no matching WMS row on the same snapshot date.

    Snapshots may span several batches and arrive out of order, so every date partition present in a
    batch is recomputed. A date has no residuals until its first WMS row arrives.
    """

    name = "nightly_residuals"

    def stream(self) -> DataFrame:
        erp_lines = with_configured_category(
            standardize_erp_archive(self.feed("erp_snapshot")), self.settings
        )
        wms_keys = standardize_wms_archive(
            self.feed("wms_snapshot"), self.settings
        ).select(*SNAPSHOT_KEY)
        return union_all(
            [
                erp_lines.withColumn("is_erp", lit(True)),
                wms_keys.withColumn("is_erp", lit(False)),
            ]
        )

    @cached_property
    def arrivals(self) -> BatchTable:
        schema = extend_schema(
            schemas.ERP_LINES_SCHEMA, is_erp=BOOLEAN, snapshot_date=DATE
        )
        return self.table("extracts", schema, partition_by=_DATE_KEY)

    @cached_property
    def result(self) -> BatchTable:
        schema = StructType([*columns(snapshot_date=DATE), *schemas.RESIDUALS_SCHEMA])
        return self.table(
            "nightly_residuals", schema, key=_DATE_KEY, partition_by=_DATE_KEY
        )

    def refresh(self, batch_id: int) -> None:
        batch_df = self.arrivals.read_batch(batch_id)
        snapshots = self.arrivals.read().filter(
            is_in_dates("snapshot_date", get_archive_dates(batch_df))
        )
        wms_keys = snapshots.filter("NOT is_erp")
        erp_lines = snapshots.filter(
            col("is_erp") & is_in_dates("snapshot_date", get_archive_dates(wms_keys))
        )
        residuals = to_residuals(
            anti_join(erp_lines, wms_keys, SNAPSHOT_KEY), keep=_DATE_KEY
        )
        self.result.commit(
            batch_id, residuals, retire=batch_df.select(*_DATE_KEY).distinct()
        )
