"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockalign.llm.workers import prepare_workers
from stockalign.operators.relational import alias_columns
from stockalign.scratch import materialize_with_metric

_SEQUENCES_PER_SHARD = 1 << 24


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pieces_per_shard: int = 8192,
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, using best-two-fit to keep the sequence count low.

    A sequence holds at most ``capacity`` contiguous tokens. Pieces are hash-partitioned into shards
    with representative length distributions, and each shard is packed by one task. This takes one
    shuffle and leaves about one partially filled sequence per shard. The result is independent of
    row order, unless exact duplicates cause enough skew to require salting by row position.

    Ties in length are broken by hash, and duplicate rows are each packed. A piece whose length is
    null, negative or above the capacity gets null for both columns.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    prepared = pieces.select("*", col(length_col).cast("long"))
    prepared = prepared.toDF(
        *(f"column_{i}" for i in range(len(pieces.columns))), "length"
    )
    hashable_cols = [name for name, dtype in prepared.dtypes if "map<" not in dtype]
    hashed, row_count = materialize_with_metric(
        prepared.withColumn("hash", xxhash64(*hashable_cols)), count("*")
    )

    num_shards = max(math.ceil(row_count / pieces_per_shard), 1)
    max_shard_size = (
        hashed.groupBy(pmod("hash", lit(num_shards)))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    num_salts = math.ceil(max_shard_size / (2 * pieces_per_shard))
    salt = pmod(xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_salts))
    sharded = hashed.withColumn(
        "shard", (pmod("hash", lit(num_shards)) + salt) % num_shards
    )

    schema = StructType(
        [
            *hashed.drop("length", "hash").schema,
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    packed = sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )
    return packed.toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` as bytes, token count and piece offsets."""
    parts = sort_array(collect_list(struct("offset", id_col, "piece", "ids")))
    sequences = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(*alias_columns(length=F.sum("length"), parts=parts)).select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    lengths = shard["length"].fill_null(-1).to_numpy()
    is_valid = (lengths >= 0) & (lengths <= capacity)
    row_indices = np.flatnonzero(is_valid)[
        np.argsort(shard["hash"].to_numpy()[is_valid])
    ]

    sequence_ids, offsets = np.zeros((2, len(shard)), np.int64)
    first_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
    for sequence_id, bin_items in enumerate(
        best_two_fit(lengths[row_indices].tolist(), capacity), first_id
    ):
        offset = 0
        for row in row_indices[bin_items]:
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += lengths[row]
    packed = shard.drop_columns(["length", "hash", "shard"])
    packed = packed.append_column("sequence_id", pa.array(sequence_ids, mask=~is_valid))
    return packed.append_column("offset", pa.array(offsets, mask=~is_valid))


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``. No length may exceed the capacity.

    Each bin is filled greedily with the longest item that still fits. Its smallest item is then
    replaced by the best-fitting pair of unpacked items, if that leaves less unused capacity.
    """
    indices = sorted(range(len(lengths)), key=lengths.__getitem__)
    unpacked = [lengths[i] for i in indices]

    def pop_item(rank: int) -> int:
        del unpacked[rank]
        return indices.pop(rank)

    while unpacked:
        bin_items = [pop_item(-1)]
        free_space = capacity - lengths[bin_items[0]]
        while num_fitting := bisect_right(unpacked, free_space):
            bin_items.append(pop_item(num_fitting - 1))
            free_space -= lengths[bin_items[-1]]

        min_length = lengths[bin_items[-1]]
        if pair := _find_best_pair(
            unpacked, more_than=min_length, at_most=min_length + free_space
        ):
            replaced = bin_items.pop()
            bin_items += [pop_item(rank) for rank in pair]
            rank = bisect_right(unpacked, min_length)
            unpacked.insert(rank, min_length)
            indices.insert(rank, replaced)
        yield bin_items


def _find_best_pair(
    lengths: list[int], more_than: int, at_most: int
) -> tuple[int, int] | None:
    """Return the (high, low) indices into sorted ``lengths`` of the pair with the largest in-bounds sum, or None."""
    best_pair, low = None, 0
    while more_than < at_most and low < len(lengths):
        high = bisect_right(lengths, at_most - lengths[low]) - 1
        if high <= low:
            break
        if lengths[low] + lengths[high] > more_than:
            best_pair = (high, low)
            more_than = lengths[low] + lengths[high]
        low = bisect_right(lengths, lengths[low])
    return best_pair
