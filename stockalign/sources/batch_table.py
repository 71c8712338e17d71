"""A merge-on-read Parquet table that applies numbered batches of changes without a full rewrite."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stockalign.functions.quantities import total
from stockalign.functions.text import clean_text
from stockalign.operators.bloom import (
    RowFilter,
    build_exclusion_filter,
    keys_of,
    roughly_keys_of,
)
from stockalign.operators.relational import join_on, union_all
from stockalign.schemas import BOOLEAN, LONG, conform_to_schema, extend_schema
from stockalign.sources.files import SUCCESS_MARKER, FileSystem
from stockalign.sources.parquet import (
    COMPRESSION,
    MissingTableError,
    create_overwrite_writer,
)

_MANIFEST = "_folders.json"
_BUCKET_COUNT = "_buckets"

# Session config key for the bucket count of new tables. The count is fixed once a table is created.
BUCKETS_SETTING = "spark.stockalign.buckets"
_DEFAULT_BUCKETS = 16

# Up to this size on disk, shuffling a table is cheaper than building Bloom filters to avoid the shuffle.
_SMALL_TABLE_BYTES = 4 << 20


class _BatchRange(NamedTuple):
    """The inclusive range of batches in one folder: a single batch, or several after compaction."""

    first: int
    last: int


@dataclass(frozen=True)
class BatchTable:
    """A table that stores its initial snapshot and each batch of changes in separate folders, merged on read.

    Each batch writes only its own rows and is committed once the manifest lists its folder, so an
    interrupted job leaves the table unchanged and a replayed batch is ignored.
    Superseded folders are retained temporarily for in-flight readers. On expiry, this instance deletes
    only those it wrote; any left by an earlier run must be cleaned up by the folder's owner.

    Attributes:
        key: the upsert key. A batch replaces all earlier rows for its keys. If empty, the table is append-only.
        partition_by: the partition columns within each folder.
        bucket_by: a code column, which must be part of the key if there is one. Files are bucketed by a hash of
            the cleaned code so that lookups can prune buckets. ``BUCKETS_SETTING`` sets the bucket count.
        compact_after: the folder count above which the newer folders are compacted into one.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    compact_after: int = 30
    _written: set[_BatchRange] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if nothing has been committed."""
        return max((batch_range.last for batch_range in self._listed()), default=None)

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch. The table must already exist."""
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            raise MissingTableError(
                f"{self.path} has no starting rows; create it first"
            )
        return last_batch_id + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def current_folders(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        return [
            self._folder(batch_range)
            for batch_range in _select_covering_ranges(self._listed())
        ]

    def create(self, df: DataFrame, batch_id: int = 0, rebalance: bool = True) -> None:
        """Write the initial snapshot unless the table already exists."""
        if self.last_batch() is None:
            self.commit(batch_id, df, rebalance=rebalance)

    def commit(
        self,
        batch_id: int,
        df: DataFrame,
        retire: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Commit the rows as the next batch. Keys in ``retire`` get tombstones that delete their earlier rows.

        ``rebalance`` shuffles the rows into fewer files. Aggregated rows are evenly partitioned without it.
        """
        if self.has_batch(batch_id):
            return
        self._compact()
        change_dfs = [
            conform_to_schema(df, self.schema).withColumn("is_retired", lit(False))
        ]
        if retire is not None:
            change_dfs.append(
                retire.select(*self.key).withColumn("is_retired", lit(True))
            )
        self._write(_BatchRange(batch_id, batch_id), union_all(change_dfs), rebalance)

    def add_up(self, journal: BatchTable) -> None:
        """Add the amounts in the journal's latest batch to the per-key totals, unless already applied.

        Calling this both before and after committing to the journal counts every entry
        exactly once, regardless of where the job was interrupted.
        """
        batch_id = journal.last_batch()
        if batch_id is None or self.has_batch(batch_id):
            return
        batch_df = journal.read_batch(batch_id)
        sum_exprs = [
            total(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        self.commit(
            batch_id,
            union_all([self.look_up(batch_df), batch_df])
            .groupBy(*self.key)
            .agg(*sum_exprs),
            rebalance=False,
        )

    def read(
        self,
        before: int | None = None,
        only: RowFilter | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the recent batch given by ``before``.

        ``only`` filters the rows. ``near`` prunes the scan to the buckets of the codes in its
        ``bucket_by`` column.
        """
        bucket_filter = lit(True)
        if near is not None and self.bucket_by:
            bucket_filter = col("bucket").isin(
                near.agg(collect_set(self._bucket())).first()[0]
            )
        return self._live(
            self._resolved(
                _select_covering_ranges(self._listed(), before), bucket_filter, only
            )
        )

    def look_up(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows for the keys in ``keys_df``. Other rows in their buckets are scanned but not shuffled."""
        return self.read(before, only=keys_of(keys_df, self.key), near=keys_df)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a recently committed batch."""
        return self._live(self._scan([_BatchRange(batch_id, batch_id)]))

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _bucket(self) -> Column:
        return pmod(xxhash64(clean_text(self.bucket_by)), lit(self._bucket_count()))

    def _bucket_count(self) -> int:
        if self._files.exists(f"{self.path}/{_BUCKET_COUNT}"):
            return int(self._files.read_bytes(f"{self.path}/{_BUCKET_COUNT}"))
        return _DEFAULT_BUCKETS

    def _record_bucket_count(self) -> None:
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
        if num_buckets < 1:
            raise ValueError(f"{BUCKETS_SETTING} must be at least 1, not {num_buckets}")
        self._files.replace_text(f"{self.path}/{_BUCKET_COUNT}", str(num_buckets))

    def _folder(self, batch_range: _BatchRange) -> str:
        return f"{self.path}/batch={batch_range.last}/since={batch_range.first}"

    def _listed(self) -> list[_BatchRange]:
        """Return committed batch ranges, oldest first. Fall back to listing folders if the manifest is missing."""
        if self._files.exists(f"{self.path}/{_MANIFEST}"):
            return [
                _BatchRange(*batch_range)
                for batch_range in json.loads(
                    self._files.read_bytes(f"{self.path}/{_MANIFEST}")
                )
            ]
        batch_ranges = (
            _BatchRange(int(first), last)
            for last in sorted(map(int, self._files.partitions(self.path, "batch")))
            for first in self._files.partitions(f"{self.path}/batch={last}", "since")
        )
        return [
            batch_range
            for batch_range in batch_ranges
            if self._files.exists(f"{self._folder(batch_range)}/{SUCCESS_MARKER}")
        ]

    def _compact(self) -> None:
        """Compact the newest folders, rewriting an older one only once the newer ones together reach its size."""
        batch_ranges = _select_covering_ranges(self._listed())
        if len(batch_ranges) <= self.compact_after:
            return
        sizes = [
            self._files.size(self._folder(batch_range)) for batch_range in batch_ranges
        ]
        oldest_index = max(
            index
            for index, size in enumerate(sizes)
            if index == 1 or size <= sum(sizes[:index])
        )
        compacted_df = self._resolved(batch_ranges[: oldest_index + 1], lit(True))
        if oldest_index == len(batch_ranges) - 1:
            compacted_df = compacted_df.filter("NOT is_retired")
        self._write(
            _BatchRange(batch_ranges[oldest_index].first, batch_ranges[0].last),
            compacted_df,
        )

    def _write(
        self, batch_range: _BatchRange, df: DataFrame, rebalance: bool = True
    ) -> None:
        existing_ranges = self._listed()
        partition_columns = list(self.partition_by)
        output_df = df.select(*self.schema.names, "is_retired")
        if self.bucket_by:
            if not existing_ranges:
                self._record_bucket_count()
            output_df = output_df.withColumn("bucket", self._bucket())
            partition_columns = [*partition_columns, "bucket"]
        if partition_columns and rebalance:
            output_df = output_df.hint("rebalance", *partition_columns)
        create_overwrite_writer(output_df).parquet(
            self._folder(batch_range),
            partitionBy=partition_columns or None,
            compression=COMPRESSION,
        )
        self._written.add(batch_range)
        self._list_and_expire([*existing_ranges, batch_range])

    def _list_and_expire(self, batch_ranges: list[_BatchRange]) -> None:
        current_ranges = set(_select_covering_ranges(batch_ranges))
        expired_ranges = set(
            [
                batch_range
                for batch_range in batch_ranges
                if batch_range not in current_ranges
            ][: -2 * self.compact_after]
        )
        retained_ranges = [
            batch_range
            for batch_range in batch_ranges
            if batch_range not in expired_ranges
        ]
        self._files.replace_text(
            f"{self.path}/{_MANIFEST}", json.dumps(retained_ranges)
        )
        for batch_range in expired_ranges & self._written:
            self._files.remove(self._folder(batch_range))
            self._written.remove(batch_range)
            if not self._files.names(
                batch_folder := f"{self.path}/batch={batch_range.last}"
            ):
                self._files.remove(batch_folder)

    def _scan(self, batch_ranges: Sequence[_BatchRange]) -> DataFrame:
        schema = extend_schema(self.schema, is_retired=BOOLEAN, batch=LONG, bucket=LONG)
        if not batch_ranges:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ranges))
        )

    def _resolved(
        self,
        batch_ranges: Sequence[_BatchRange],
        bucket_filter: Column,
        only: RowFilter | None = None,
    ) -> DataFrame:
        """Return each key's rows, including tombstones, from the latest folder that contains the key."""
        only = only or (lambda df: df)
        scanned_df = self._scan(batch_ranges).filter(bucket_filter)
        if not self.key or len(batch_ranges) < 2:
            return only(scanned_df)
        if self._files.size(self._folder(batch_ranges[-1])) > _SMALL_TABLE_BYTES:
            return only(self._sifted(batch_ranges, bucket_filter))
        latest_versions_df = (
            self._scan(batch_ranges[:-1])
            .filter(bucket_filter)
            .groupBy(*self.key)
            .agg(F.max("batch").alias("newest"))
        )
        return join_on(only(scanned_df), latest_versions_df, self.key, "left").filter(
            col("batch") == coalesce("newest", "batch")
        )

    def _sifted(
        self, batch_ranges: Sequence[_BatchRange], bucket_filter: Column
    ) -> DataFrame:
        """Resolve a large table's latest rows, using Bloom filters to avoid shuffling unchanged or superseded rows.

        Keep all rows in the newest folder, plus those in the oldest whose keys appear in no other folder.
        The latest versions among the remaining rows are determined from their key and batch columns alone.
        """
        latest_df, intermediate_df, base_df = (
            self._scan(ranges).filter(bucket_filter)
            for ranges in (batch_ranges[:1], batch_ranges[1:-1], batch_ranges[-1:])
        )
        changes_df = union_all([latest_df, intermediate_df])
        version_key = [*self.key, "batch"]
        unchanged_df = base_df.transform(build_exclusion_filter(changes_df, self.key))
        unresolved_df = union_all(
            [intermediate_df, base_df.transform(roughly_keys_of(changes_df, self.key))]
        )
        latest_versions_df = (
            union_all([latest_df, unresolved_df])
            .groupBy(*self.key)
            .agg(F.max("batch").alias("batch"))
        )
        retained_versions_df = latest_versions_df.filter(
            col("batch") < batch_ranges[0].last
        )
        candidates_df = unresolved_df.transform(
            roughly_keys_of(retained_versions_df, version_key)
        )
        return union_all(
            [
                latest_df,
                unchanged_df,
                join_on(candidates_df, retained_versions_df, version_key, "left_semi"),
            ]
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT is_retired").select(*self.schema.names)


def _select_covering_ranges(
    batch_ranges: Sequence[_BatchRange], before: int | None = None
) -> list[_BatchRange]:
    """Return the fewest ranges that cover all batches, newest first."""
    selected_ranges = []
    covered_from = math.inf if before is None else before
    for batch_range in sorted(
        batch_ranges, key=lambda batch_range: (-batch_range.last, batch_range.first)
    ):
        if batch_range.last < covered_from:
            selected_ranges.append(batch_range)
            covered_from = batch_range.first
    return selected_ranges
