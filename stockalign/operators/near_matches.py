"""Fuzzy joins that avoid a Cartesian product within each block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    arrays_zip,
    col,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockalign.operators.ordering import with_running_totals
from stockalign.operators.relational import join_on, alias_columns, union_all

# Long strings are hashed in chunks of this many characters to keep the cost roughly linear.
_CHUNK_LENGTH = 128

# Sentinel edit position for the pattern that represents the unedited string.
_NO_EDIT_POSITION = -1


def find_one_edit_pairs(
    left: DataFrame, right: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for rows in the same block whose strings have edit distance 1.

    Both inputs need a stable ``id``. Distinct strings are one edit apart if and only if they become
    equal after deleting a character from one, or from both at the same position. Rows are joined on
    hashes of these patterns, so only true neighbours are paired, regardless of string length.
    """
    left_patterns = _build_edit_patterns(left, block_cols, text_col).toDF(
        "left_id", "left_place", "pattern"
    )
    right_patterns = _build_edit_patterns(right, block_cols, text_col).toDF(
        "right_id", "right_place", "pattern"
    )
    min_pos = least("left_place", "right_place")
    max_pos = greatest("left_place", "right_place")
    matches = left_patterns.join(right_patterns, "pattern").filter(
        (min_pos == max_pos) | (min_pos == _NO_EDIT_POSITION)
    )
    pairs = matches.groupBy("left_id", "right_id").agg(
        F.min(max_pos).alias("before_edit")
    )

    # Verify against the actual values to exclude identical strings and hash collisions.
    for side, df in (("left", left), ("right", right)):
        values = df.select(
            col("id").alias(f"{side}_id"), struct(*block_cols, text_col).alias(side)
        )
        pairs = pairs.join(values, f"{side}_id")
    left_text = col("left")[text_col]
    right_text = col("right")[text_col]

    def split_at_edit(side: str) -> Column:
        text = col(side)[text_col]
        edit_pos = col("before_edit")
        skip_length = (
            length(text) == greatest(length(left_text), length(right_text))
        ).cast("int")
        return col(side).withField(
            text_col,
            array(F.left(text, edit_pos), substr(text, edit_pos + skip_length + 1)),
        )

    is_one_edit_apart = (left_text != right_text) & (
        split_at_edit("left") == split_at_edit("right")
    )
    return pairs.filter(is_one_edit_apart).select("left_id", "right_id")


def _build_edit_patterns(
    df: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return one row per edit pattern: its ``id``, prefix length (``before_edit``) and ``pattern`` hash."""
    # A string exactly one chunk long can match both short and long strings, so it gets both pattern types.
    short_df = df.filter(length(text_col) <= _CHUNK_LENGTH)
    long_df = df.filter(length(text_col) >= _CHUNK_LENGTH)
    return union_all(
        [
            _build_deletion_patterns(short_df, block_cols, text_col),
            _build_wildcard_patterns(long_df, block_cols, text_col),
        ]
    )


def _build_deletion_patterns(
    df: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Hash the full string and each of its single-character deletions."""
    edit_pos = col("before_edit")
    exploded = df.withColumn(
        "before_edit", explode(sequence(lit(_NO_EDIT_POSITION), length(text_col) - 1))
    )
    variant = concat(F.left(text_col, edit_pos), substr(text_col, edit_pos + 2))
    return exploded.select(
        "id", "before_edit", xxhash64(*block_cols, variant).alias("pattern")
    )


def _build_wildcard_patterns(
    df: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Hash the string with a wildcard substituted or inserted at each position.

    This produces twice as many patterns as deletion does, but runs in linear time.
    """
    hashes = alias_columns(
        block=xxhash64(lit(0), *block_cols),
        heads=_prefix_hashes(col(text_col)),
        tails=reverse(_prefix_hashes(reverse(text_col))),
    )
    splits = arrays_zip(
        "heads", "tails", F.slice("tails", 2, size("tails")).alias("shorter_tails")
    )
    per_split = df.select("id", *hashes).select(
        "id", "block", posexplode(splits).alias("before_edit", "cut")
    )
    per_suffix = per_split.withColumn(
        "tail", explode(array("cut.tails", "cut.shorter_tails"))
    ).dropna(subset="tail")
    return per_suffix.select(
        "id", "before_edit", xxhash64("block", "cut.heads", "tail").alias("pattern")
    )


def _prefix_hashes(text: Column) -> Column:
    """Return an array of hashes for every prefix of ``text``, from the empty prefix to the full string."""
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0)
    initial_hashes = array(lit(0).cast("long"))
    chunk_seeds = aggregate(
        chunks,
        initial_hashes,
        lambda acc, chunk: array_append(acc, xxhash64(element_at(acc, -1), chunk)),
    )

    def hash_chunk_prefixes(chunk: Column, seed: Column) -> Column:
        return transform(
            sequence(lit(1), length(chunk)),
            lambda end: xxhash64(seed, F.left(chunk, end)),
        )

    return concat(
        initial_hashes,
        flatten(array_compact(zip_with(chunks, chunk_seeds, hash_chunk_prefixes))),
    )


def find_adjacent_pairs(
    left: DataFrame,
    right: DataFrame,
    blocking_keys: Sequence[Sequence[str]],
    value_col: str,
) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for each row and its neighbours by ``value_col`` in the other input.

    Both inputs need a stable ``id``. For each blocking key, the rows of a block are sorted
    together, and every row is paired with the nearest preceding and following row from the other input.
    """
    block_hashes = array(
        *(
            xxhash64(lit(index), *block_cols)
            for index, block_cols in enumerate(blocking_keys)
        )
    )
    combined = union_all(
        df.select(
            "id",
            value_col,
            *alias_columns(is_left=lit(from_left), block=explode(block_hashes)),
        )
        for df, from_left in ((left, True), (right, False))
    )
    is_left = col("is_left")
    ranked = with_running_totals(
        combined,
        ["block"],
        [value_col, "id"],
        lefts=is_left.cast("int"),
        rights=(~is_left).cast("int"),
    )
    same_side_rank = when(is_left, col("lefts")).otherwise(col("rights"))
    other_side_rank = when(is_left, col("rights")).otherwise(col("lefts"))
    candidates = ranked.select(
        "block",
        *alias_columns(is_left=~is_left, rank=same_side_rank, other_id=col("id")),
    )
    probes = ranked.select(
        "block",
        "is_left",
        "id",
        explode(array(other_side_rank, other_side_rank + 1)).alias("rank"),
    )
    row_id, other_id = col("id"), col("other_id")
    pairs = join_on(
        probes.filter(col("rank") > 0), candidates, ["block", "is_left", "rank"]
    ).select(
        alias_columns(
            left_id=when(is_left, row_id).otherwise(other_id),
            right_id=when(is_left, other_id).otherwise(row_id),
        )
    )
    return pairs.distinct()
