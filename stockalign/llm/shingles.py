"""Per-document word shingle sets, globally ordered by ascending document frequency.

Shingles are identified by 64-bit hashes. Shingles unique to one document are omitted: they sort
first and cannot contribute to any overlap. Shingles that occur in exactly the same documents are
adjacent in the ordering and are collapsed into one *run*, weighted by its shingle count.
Two near-duplicate documents therefore compress to a few runs, regardless of their length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, inline, sort_array, struct
from xxhash import xxh3_128_digest

from stockalign.llm.hashing import find_run_starts, mix64, hash_shingles, hash_words
from stockalign.operators.relational import alias_columns
from stockalign.scratch import materialize_with_metric

# A shingle is hot if at least this many documents in a batch contain it. The most frequent (24 bytes each) are broadcast.
_HOT_IN_BATCH, _MAX_HOT = 16, 1 << 18
_SHINGLES_PER_BUCKET, _MIN_BUCKETS = 1 << 19, 256

_SHINGLE_STATS_SCHEMA = "doc long, size long, fingerprint binary, hot array<struct<shingle: long, holders: long>>"
_RUNS_SCHEMA = "doc long, holders long, run long, owner long, weight long"


class ShingleStats(NamedTuple):
    """Materialized rows with the shingle set ``size`` and ``fingerprint`` of each ``doc``, plus the sum of the sizes."""

    rows: DataFrame
    shingles: int


def compute_shingle_stats(texts_df: DataFrame, shingle_size: int) -> ShingleStats:
    """Compute shingle set statistics for each ``doc`` and binary ``text``, and record each batch's hot shingles."""
    stats_df = texts_df.mapInArrow(
        lambda batches: (
            _compute_batch_stats(batch, shingle_size) for batch in batches if len(batch)
        ),
        _SHINGLE_STATS_SCHEMA,
    )
    return ShingleStats(*materialize_with_metric(stats_df, F.sum("size")))


def find_shared_runs(
    texts_df: DataFrame, shingle_size: int, stats: ShingleStats
) -> DataFrame:
    """Return each ``doc`` that shares a shingle with another document, with its ``runs`` in global order.

    Each run has a document frequency (``holders``), an id, a representative document (``owner``) that
    is the same for all documents in the run, and a ``weight``. Shingles are shuffled to buckets as
    packed arrays. Hot shingles are salted by document to avoid skew and take their sort key from ``stats``.
    """
    hot_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _collect_hot_shingles(stats.rows)
    )
    num_buckets = max(math.ceil(stats.shingles / _SHINGLES_PER_BUCKET), _MIN_BUCKETS)

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_shingles(batch, shingle_size, num_buckets, hot_broadcast.value)
            for batch in batches
            if len(batch)
        )

    postings_df = texts_df.filter("doc IS NOT NULL").mapInArrow(
        bucket_batches, "bucket long, shingles binary, doc_steps binary"
    )
    partial_runs_df = postings_df.groupBy("bucket").applyInArrow(
        lambda bucket: _runs_in_bucket(bucket, hot_broadcast.value), _RUNS_SCHEMA
    )
    runs_df = (
        partial_runs_df.repartition("doc")
        .groupBy("doc", "holders", "run", "owner")
        .agg(F.sum("weight").alias("weight"))
    )
    sorted_runs = sort_array(collect_list(struct("holders", "run", "owner", "weight")))
    return runs_df.groupBy("doc").agg(sorted_runs.alias("runs"))


def _build_shingle_sets(batch: pa.RecordBatch, shingle_size: int) -> list[np.ndarray]:
    return [
        hash_shingles(hash_words(text), shingle_size).view(np.int64)
        for text in batch["text"].to_pylist()
    ]


def _compute_batch_stats(batch: pa.RecordBatch, shingle_size: int) -> pa.RecordBatch:
    shingle_sets = _build_shingle_sets(batch, shingle_size)
    shingles, doc_freqs = np.unique(np.concatenate(shingle_sets), return_counts=True)
    is_hot = doc_freqs >= _HOT_IN_BATCH
    hot_entries = pa.StructArray.from_arrays(
        [shingles[is_hot], doc_freqs[is_hot]], ["shingle", "holders"]
    )
    # Emit each hot shingle once per batch, on the first row that contains it.
    row_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )
    first_rows = row_indices[
        _find_first_indices(shingles[is_hot], np.concatenate(shingle_sets))
    ]
    order = np.argsort(first_rows, kind="stable")
    return pa.record_batch(
        {
            "doc": batch["doc"],
            "size": [len(shingle_set) for shingle_set in shingle_sets],
            "fingerprint": [
                xxh3_128_digest(shingle_set.tobytes()) for shingle_set in shingle_sets
            ],
            "hot": pa.ListArray.from_arrays(
                np.searchsorted(first_rows[order], range(len(shingle_sets) + 1)),
                hot_entries.take(order),
            ),
        }
    )


def _lookup_indices(
    values: np.ndarray, keys: np.ndarray | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in the small ``keys`` array, or -1 if it is missing."""
    return pc.index_in(values, pa.array(keys)).fill_null(-1).to_numpy()


def _find_first_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence in the larger ``values`` array."""
    key_indices = _lookup_indices(values, keys)
    match_indices = np.flatnonzero(key_indices >= 0)
    return match_indices[np.unique(key_indices[match_indices], return_index=True)[1]]


def _collect_hot_shingles(stats_df: DataFrame) -> pa.Table:
    batch_counts_df = stats_df.filter("doc IS NOT NULL").select("doc", inline("hot"))
    totals_df = batch_counts_df.groupBy("shingle").agg(
        *alias_columns(holders=F.sum("holders"), owner=F.min("doc"))
    )
    return totals_df.orderBy(desc("holders"), "shingle").limit(_MAX_HOT).toArrow()


def _bucket_shingles(
    batch: pa.RecordBatch, shingle_size: int, num_buckets: int, hot_table: pa.Table
) -> pa.RecordBatch:
    """Return one row per bucket with its shingles and their document ids, which are delta-encoded to compress well."""
    shingle_sets = _build_shingle_sets(batch, shingle_size)
    shingles = np.concatenate(shingle_sets)
    doc_ids = np.repeat(
        batch["doc"].to_numpy(), [len(shingle_set) for shingle_set in shingle_sets]
    )
    partition_keys = np.where(
        _lookup_indices(shingles, hot_table["shingle"].to_numpy()) >= 0,
        doc_ids,
        shingles,
    )
    bucket_ids = (mix64(partition_keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    shingles = shingles[order]
    doc_ids = doc_ids[order]

    starts = find_run_starts(bucket_ids)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    offsets = pa.py_buffer(
        (np.append(starts, len(doc_ids)) * doc_ids.itemsize).astype(np.int32)
    )

    def pack_by_bucket(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )

    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "shingles": pack_by_bucket(shingles),
            "doc_steps": pack_by_bucket(deltas),
        }
    )


def _runs_in_bucket(bucket: pa.Table, hot_table: pa.Table) -> pa.Table:
    """Compute each document's partial runs from the shingles in one bucket."""
    shingles = np.frombuffer(b"".join(bucket["shingles"].to_pylist()), np.int64)
    doc_ids = np.concatenate(
        [
            np.frombuffer(deltas, np.int64).cumsum()
            for deltas in bucket["doc_steps"].to_pylist()
        ]
    )
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]

    hot_shingles = hot_table["shingle"].to_numpy()
    is_shared = _lookup_indices(shingles, hot_shingles) >= 0
    is_duplicate = shingles[1:] == shingles[:-1]
    is_shared[1:] |= is_duplicate
    is_shared[:-1] |= is_duplicate
    shingles = shingles[is_shared]
    doc_ids = doc_ids[is_shared]
    order = np.lexsort((doc_ids, shingles))
    distinct_indices = order[find_run_starts(shingles[order], doc_ids[order])]
    shingles = shingles[distinct_indices]
    doc_ids = doc_ids[distinct_indices]

    # A run's id is a hash of its document ids. Hot shingles are split across buckets, so each forms its own run.
    starts = find_run_starts(shingles)
    doc_counts = np.diff(starts, append=len(shingles))
    run_ids = np.add.reduceat(mix64(doc_ids), starts).view(np.int64)
    runs = {"holders": doc_counts.copy(), "run": run_ids, "owner": doc_ids[starts]}
    hot_indices = _lookup_indices(shingles[starts], hot_shingles)
    for run_col, hot_col in zip(runs, ("holders", "shingle", "owner")):
        runs[run_col][hot_indices >= 0] = hot_table[hot_col].to_numpy()[
            hot_indices[hot_indices >= 0]
        ]

    postings = pa.table(
        {
            "doc": doc_ids,
            **{
                run_col: np.repeat(values, doc_counts)
                for run_col, values in runs.items()
            },
        }
    )
    weighted_runs = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return weighted_runs.rename_columns({"count_all": "weight"})
