"""Shared streaming job logic: feed ingestion, idempotent micro-batch writes and checkpoint recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockalign.operators.feeds import clean_movements
from stockalign.operators.relational import union_all
from stockalign.scratch import scratch_scope
from stockalign.settings import DEFAULT_SETTINGS, Settings
from stockalign.sources.batch_table import BatchTable
from stockalign.sources.parquet import ParquetSources

# Rows and duplicates can arrive arbitrarily late and no data may be lost, so a watermark cannot bound the
# state. It holds one ID per feed row, evenly hash-partitioned, and is kept on disk instead of the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Serialize query startup, since each job temporarily sets these options on a possibly shared session.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a table under ``folder/name`` and resume from a checkpoint.

    Each micro-batch of ``stream`` is first committed to ``arrivals``. ``refresh`` then computes the
    result's changes from persisted data only, so a retry after a failure produces the same rows.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        sources: ParquetSources,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        max_bytes_per_batch: int = 1 << 30,
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.folder = f"{folder}/{self.name}"
        self.settings = settings
        self.max_bytes_per_batch = max_bytes_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to write to ``arrivals``."""

    @property
    @abstractmethod
    def arrivals(self) -> BatchTable:
        """The landing table for the stream's micro-batches."""

    @property
    def result(self) -> BatchTable:
        """The job's output table."""
        return self.arrivals

    def prepare(self) -> None:
        """Write the job's initial state unless a previous run has already done so."""

    def refresh(self, batch_id: int) -> None:
        """Apply one batch of ``arrivals`` to ``result``."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; if omitted, process available files and stop."""
        self.prepare()
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        with _QUERY_START_LOCK, _temporary_conf_defaults(self.spark, _STATE_STORE_CONF):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the result as of the last committed micro-batch. Safe while the job runs and from other processes."""
        return self.result.read()

    def feed(self, table: str) -> DataFrame:
        """Read a source table as a stream."""
        return self.sources.read_stream(table, self.max_bytes_per_batch)

    def movements(self) -> DataFrame:
        """Return the stream of cleaned, deduplicated WMS movements."""
        return clean_movements(self.feed("wms_movement"), self.settings)

    def table(
        self, name: str, schema: StructType, **table_options: str | Sequence[str]
    ) -> BatchTable:
        """Return a table in the job's folder, forwarding ``table_options`` to ``BatchTable``."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, **table_options)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark numbers micro-batches from 0, but table batch 0 is reserved for the initial snapshot.
        table_batch_id = batch_id + 1
        if self.arrivals.has_batch(table_batch_id):
            # The batch is already committed, but it must still be evaluated to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.arrivals.commit(table_batch_id, batch_df)
        if not self.result.has_batch(table_batch_id):
            with scratch_scope(self.spark):
                self.refresh(table_batch_id)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they share a checkpoint, wrapping each row in a struct named after its stream."""
    return union_all(
        stream_df.select(struct("*").alias(name)) for name, stream_df in streams.items()
    )


def select_stream_rows(name: str, multiplexed_df: DataFrame) -> DataFrame:
    """Extract the named stream's rows from the output of ``multiplex_streams``."""
    return multiplexed_df.filter(col(name).isNotNull()).select(f"{name}.*")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, conf: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset session options while a query starts, then unset them on exit."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
