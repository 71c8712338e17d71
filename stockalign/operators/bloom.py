"""Blocked Bloom filters as tables of 64-bit words, built and probed with ordinary aggregations and joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from stockalign.operators.relational import semi_join, alias_columns

RowFilter = Callable[[DataFrame], DataFrame]

# Three keys per word and six bits per key give a false positive rate of about 0.2%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 6

# Maximum row count of a broadcast filter. It rejects 90% of non-matching rows for up to 40 million
# keys, which is about 1 GB of feed data, the default micro-batch size.
_BROADCAST_WORDS = 1 << 22


def estimate_word_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the number of words needed for a Bloom filter over the keys in ``df``."""
    return (
        df.agg(approx_count_distinct(xxhash64(*keys))).first()[0] // _KEYS_PER_WORD + 1
    )


def build(df: DataFrame, keys: Sequence[str], word_count: int) -> DataFrame:
    """Build a Bloom filter over the keys in ``df``: one row per populated ``word`` index, with its ``bits``."""
    word_masks = _with_key_hash(df, keys).select(
        alias_columns(word=_word_index(word_count), bits=_bit_mask())
    )
    return word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))


def filter_definitely_absent(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, word_count: int
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter."""
    return _probe(df, keys, bloom_filter, word_count, "left_anti")


def roughly_keys_of(batch: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a shuffle-free filter that keeps all rows whose key is in the batch, plus some false positives.

    The broadcast Bloom filter is bounded in size. A very large batch only raises the false positive rate.
    """
    bloom_filter = broadcast(build(batch, keys, _BROADCAST_WORDS))
    return lambda df: _probe(df, keys, bloom_filter, _BROADCAST_WORDS, "left_semi")


def build_exclusion_filter(batch: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a shuffle-free filter that keeps exactly the rows that ``roughly_keys_of`` drops."""
    bloom_filter = broadcast(build(batch, keys, _BROADCAST_WORDS))
    return lambda df: filter_definitely_absent(df, keys, bloom_filter, _BROADCAST_WORDS)


def keys_of(batch: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build an exact semi-join filter on the batch's keys, with a Bloom prefilter to minimize the shuffle."""
    return lambda df: semi_join(df.transform(roughly_keys_of(batch, keys)), batch, keys)


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_hash", xxhash64(*keys))


def _word_index(word_count: int) -> Column:
    # Rehash so that the word index is independent of the bit positions.
    return pmod(xxhash64("_hash"), lit(word_count))


def _bit_mask() -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )


def _probe(
    df: DataFrame,
    keys: Sequence[str],
    bloom_filter: DataFrame,
    word_count: int,
    how: str,
) -> DataFrame:
    all_bits_set = (_word_index(word_count) == col("word")) & (
        bitwise_not("bits").bitwiseAND(_bit_mask()) == 0
    )
    return _with_key_hash(df, keys).join(bloom_filter, all_bits_set, how).drop("_hash")
