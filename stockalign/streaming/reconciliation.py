"""Run the incremental reconciliation as files arrive in the ERP and WMS change feeds."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from stockalign.plans.incremental import IncrementalReconciliation
from stockalign.schemas import SOURCE_SCHEMAS, columns
from stockalign.sources.batch_table import BatchTable
from stockalign.streaming.job import StreamJob, multiplex_streams, select_stream_rows

_FEEDS = ("erp_change", "wms_movement")


class LiveReconciliation(StreamJob):
    """Updates the reconciliation on each micro-batch. The stream assigns batch IDs and replays interrupted batches."""

    name = "reconciliation"

    def stream(self) -> DataFrame:
        return multiplex_streams(**{name: self.feed(name) for name in _FEEDS})

    @cached_property
    def arrivals(self) -> BatchTable:
        return self.table(
            "feeds", columns(**{name: SOURCE_SCHEMAS[name] for name in _FEEDS})
        )

    @cached_property
    def result(self) -> BatchTable:
        return self.reconciliation.table

    @cached_property
    def reconciliation(self) -> IncrementalReconciliation:
        """The persisted reconciliation state, including the ERP and WMS mirrors."""
        return IncrementalReconciliation(self.sources, self.folder, self.settings)

    def prepare(self) -> None:
        self.reconciliation.create()

    def refresh(self, batch_id: int) -> None:
        batch_df = self.arrivals.read_batch(batch_id)
        self.reconciliation.refresh(
            batch_id, *(select_stream_rows(name, batch_df) for name in _FEEDS)
        )
