"""Near-duplicate detection with an exact Jaccard similarity join on word shingles, using prefix trees.

Prefix filtering: two sets can only be similar if they share an element within a short prefix of the
global order. Every shingle has an ``owner``, used as a blocking key. A set is assigned to the candidate
group (``circle``) of each owner in its prefix, so similar sets always share at least one group. A task
indexes a group's sets in a ``PrefixTree`` and probes it with the same sets.

A group too large for one task is joined in two passes. First each of its blocks is self-joined,
which connects a cluster of near duplicates in linear time. Then the sets outside the group's largest
component probe all of its blocks. Only pairs that are already connected are skipped.

Counting links requires those pairs too, so every set probes all blocks of its groups, and each pair
is counted only in the group of its first shared shingle run. Tasks emit counts rather than pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from stockalign.llm.columns import text_or_empty
from stockalign.llm.prefix_tree import OrderedSet, PrefixTree
from stockalign.llm.shingles import find_shared_runs, compute_shingle_stats
from stockalign.llm.workers import prepare_workers
from stockalign.operators.bloom import build_exclusion_filter, roughly_keys_of
from stockalign.operators.graph import connected_components
from stockalign.operators.relational import join_on, alias_columns, union_all
from stockalign.scratch import materialize, materialize_and_check_any
from stockalign.session import get_shuffle_partitions

# Fixed task overhead per set, measured in runs and added to the set's own run count.
_LOAD_PER_SET = 100
_TILE_COLUMNS = (
    "circle",
    "tile",
    "label",
    "size",
    "holders",
    "run",
    "weight",
    "probes",
    "is_stored",
)


def link_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_load: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words forms one
    shingle. Returns one row per distinct integer id, dropping the other input columns and adding
    ``n_shingles``; ``component_id``, the smallest id in the connected component; and ``kept``, which flags
    that smallest id. ``block_load`` is the approximate number of runs per tree and does not affect results.
    ``count_links`` adds ``n_links``, the number of other directly linked documents. Its cost is quadratic
    in the number of distinct texts in a near-duplicate cluster, distributed over tasks of bounded size.

    The threshold is inclusive. Null texts and texts with no words are never linked, and texts are
    never truncated. Duplicate rows count once. An id that is null or maps to multiple shingle sets
    is ambiguous: it yields a single unlinked row that is marked as kept.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    prepare_workers(docs.sparkSession)
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        alias_columns(
            doc=col(id_col).cast("long"), text=text_or_empty(text_col).cast("binary")
        )
    )
    stats = compute_shingle_stats(texts, width)
    documents = materialize(_with_representatives(stats.rows))

    sets = (
        documents.filter("doc = representative")
        .select("doc", "size")
        .join(find_shared_runs(texts, width, stats), "doc")
    )
    sets = materialize(
        sets.withColumn("circles", _owners_in_prefix(min_jaccard)).filter(
            _has_enough_shared_shingles(min_jaccard)
        )
    )
    members, has_split_groups = _assign_candidate_groups(sets, block_load)
    components = _connect(
        members, has_split_groups, min_jaccard, block_load
    ).withColumnRenamed("node", "representative")

    component = coalesce("component", "representative")
    output_cols = alias_columns(
        n_shingles=col("size"),
        component_id=component,
        kept=component.eqNullSafe(col("doc")),
    )
    linked_df = documents.withColumn(
        "representative", coalesce("representative", "doc")
    )
    linked_df = linked_df.join(components, "representative", "left")
    if count_links:
        linked_df = linked_df.join(
            _count_links(documents, members, min_jaccard), "representative", "left"
        )
        output_cols = [*output_cols, coalesce("links", lit(0)).alias("n_links")]
    return linked_df.select(col("doc").alias(id_col), *output_cols)


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float
) -> DataFrame:
    """Drop the near duplicates found by ``link_documents`` with the given options, preserving the input columns.

    Rows are deduplicated by id and text, so distinct texts that share an id are retained. Rows with a null id
    are always kept. A fixed-size Bloom filter lets most retained documents bypass the shuffle.
    """
    linked_df = link_documents(docs, id_col=id_col, text_col=text_col, **options)
    dropped_ids = materialize(
        linked_df.filter("NOT kept").select(col(id_col).alias("id"))
    )
    nested_df = docs.select(
        col(id_col).cast("long").alias("id"), struct("*").alias("document")
    )
    keyed_df = nested_df.filter("id IS NOT NULL")
    candidate_ids = dropped_ids.union(
        keyed_df.groupBy("id").count().filter("count > 1").select("id")
    )

    candidate_df = keyed_df.transform(roughly_keys_of(candidate_ids, ["id"])).join(
        dropped_ids, "id", "left_anti"
    )
    digest = sha2(col("document")[text_col].cast("string"), 256)
    deduplicated_df = candidate_df.withColumn("digest", digest).dropDuplicates(
        ["id", "digest"]
    )
    passthrough_df = keyed_df.transform(build_exclusion_filter(candidate_ids, ["id"]))
    return union_all(
        [nested_df.filter("id IS NULL"), passthrough_df, deduplicated_df]
    ).select("document.*")


def _with_representatives(stats_df: DataFrame) -> DataFrame:
    """Return each ``doc``, its ``size`` and its ``representative`` (smallest id with that set; null if unlinkable)."""
    fingerprint = F.max("fingerprint")
    can_link = (
        col("doc").isNotNull()
        & (F.max("size") > 0)
        & (F.min("fingerprint") == fingerprint)
    )
    documents = stats_df.groupBy("doc").agg(
        *alias_columns(size=F.max("size"), fingerprint=when(can_link, fingerprint))
    )
    representatives = (
        documents.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc").alias("representative"))
    )
    return join_on(documents, representatives, ["fingerprint"], "left").drop(
        "fingerprint"
    )


def _meets_min_overlap(overlap: Column, min_jaccard: Fraction) -> Column:
    """Check whether ``overlap`` could reach the Jaccard threshold in the best case, given this row's ``size``."""
    return overlap * min_jaccard.denominator >= col("size") * min_jaccard.numerator


def _shared_shingle_count() -> Column:
    return aggregate(
        "runs.weight", lit(0).cast("long"), lambda acc, weight: acc + weight
    )


def _has_enough_shared_shingles(min_jaccard: Fraction) -> Column:
    return _meets_min_overlap(_shared_shingle_count(), min_jaccard)


def _owners_in_prefix(min_jaccard: Fraction) -> Column:
    """Return the distinct owners of the prefix runs, where a sufficient overlap could still start."""

    def extend_prefix(acc: Column, run: Column) -> Column:
        in_prefix = _meets_min_overlap(acc["remaining"], min_jaccard).cast("int")
        return struct(
            alias_columns(
                remaining=acc["remaining"] - run["weight"],
                length=acc["length"] + in_prefix,
            )
        )

    prefix = aggregate(
        "runs",
        struct(alias_columns(remaining=_shared_shingle_count(), length=lit(0))),
        extend_prefix,
    )
    return array_distinct(F.slice("runs.owner", 1, prefix["length"]))


def _assign_candidate_groups(
    sets: DataFrame, block_load: int
) -> tuple[DataFrame, bool]:
    """Return one row per set and non-singleton group, with its block count, and whether any group is split."""
    load = (size("runs") + _LOAD_PER_SET).alias("load")
    columns = (
        "doc",
        "size",
        "runs.holders",
        "runs.run",
        "runs.weight",
        "runs.owner",
        load,
    )
    members = sets.select(*columns, explode("circles").alias("circle"))
    num_blocks = least(ceil(F.sum("load") / block_load), ceil(count("*") / 2))
    groups = (
        members.groupBy("circle")
        .agg(*alias_columns(sets=count("*"), blocks=num_blocks))
        .filter("sets > 1")
    )
    groups, has_split_groups = materialize_and_check_any(
        groups.drop("sets"), col("blocks") > 1
    )
    return members.join(groups, "circle"), has_split_groups


def _connect(
    members: DataFrame, has_split_groups: bool, min_jaccard: Fraction, block_load: int
) -> DataFrame:
    """Compute the connected components of the similarity graph."""
    members = members.drop("owner")
    # Hash each set in a split group to two blocks so that components merge across blocks.
    block_ids = explode(
        array_distinct(array(_block_id("blocks", 0), _block_id("blocks", 1)))
    )
    tile_cols = alias_columns(
        tile=block_ids, label=col("doc"), probes=lit(True), is_stored=lit(True)
    )
    components = connected_components(
        materialize(_join_tiles(members.select("*", *tile_cols), min_jaccard))
    )
    if not has_split_groups:
        return components

    components = materialize(components.select("node", "component"))
    labelled_df = members.filter("blocks > 1").join(
        components.toDF("doc", "label"), "doc", "left"
    )
    labelled_df = materialize(labelled_df.withColumn("label", coalesce("label", "doc")))
    links, has_new_links = materialize_and_check_any(
        _join_tiles(
            _tile_outside_largest_component(labelled_df, block_load), min_jaccard
        )
    )
    return (
        connected_components(components.union(links)) if has_new_links else components
    )


def _block_id(count_col: str, seed: int) -> Column:
    return pmod(xxhash64("circle", "doc", lit(seed)), col(count_col))


def _tile_outside_largest_component(members: DataFrame, block_load: int) -> DataFrame:
    """Build a tile grid per group, where sets outside its largest component (rows) probe all its sets (columns)."""
    loads = members.groupBy("circle", "label").agg(F.sum("load").alias("load"))
    grid_aggs = alias_columns(
        largest=max_by("label", struct("load", "label")),
        rows=ceil((F.sum("load") - F.max("load")) / block_load),
    )
    members = members.join(
        materialize(loads.groupBy("circle").agg(*grid_aggs).filter("rows > 0")),
        "circle",
    )
    return _replicate_to_tiles(members.filter("label != largest"), members)


def _replicate_to_tiles(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Replicate each probe-side set across one row of its group's grid, and each build-side set down one column."""

    def explode_indices(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    probe_df = probe_df.select(
        "*",
        *alias_columns(
            row=_block_id("rows", 2), column=explode_indices("blocks"), probes=lit(True)
        ),
    )
    build_df = build_df.select(
        "*",
        *alias_columns(
            row=explode_indices("rows"),
            column=_block_id("blocks", 0),
            probes=lit(False),
        ),
    )
    tile_id = col("row") * col("blocks") + col("column")
    return probe_df.union(build_df).withColumns(
        {"tile": tile_id, "is_stored": ~col("probes")}
    )


def _count_links(
    documents: DataFrame, members: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Count the other documents that are exact or near duplicates of each ``representative``, as ``links``."""
    doc_counts = (
        documents.dropna().groupBy("representative").agg(count("*").alias("copies"))
    )
    members = members.join(doc_counts.toDF("doc", "copies"), "doc")
    members = members.withColumns({"label": col("doc"), "rows": col("blocks")})
    tiles = _replicate_to_tiles(members, members).select(
        *_TILE_COLUMNS, "owner", "copies"
    )
    near_counts = _apply_per_tile(
        tiles,
        lambda tile: _count_links_in_tile(tile, min_jaccard),
        "representative long, links long",
    )
    exact_counts = doc_counts.select("representative", col("copies") - 1)
    return (
        near_counts.union(exact_counts)
        .groupBy("representative")
        .agg(F.sum("links").alias("links"))
    )


def _join_tiles(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    return _apply_per_tile(
        members.select(*_TILE_COLUMNS),
        lambda tile: _join_tile(tile, min_jaccard),
        "node long, root long",
    )


def _apply_per_tile(
    members: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Tiles are small but CPU-intensive, so set an explicit partition count to stop AQE from coalescing them.
    partitioned_df = members.repartition(
        get_shuffle_partitions(members.sparkSession), "circle", "tile"
    )
    return partitioned_df.groupBy("circle", "tile").applyInArrow(func, schema)


def _to_ordered_set(row: dict[str, Any]) -> OrderedSet:
    return OrderedSet(
        row["label"], row["size"], list(zip(row["holders"], row["run"])), row["weight"]
    )


def _join_tile(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Return a spanning forest of the links in one tile.

    Build-only sets can only be matched by a probe, so they are all inserted before the first probe.
    Sets with the fewest unshared shingles go next, as they are the most likely to connect others.
    """

    def sort_key(row: dict[str, Any]) -> tuple[bool, int, int]:
        return row["probes"], row["size"] - sum(row["weight"]), -row["holders"][0]

    tree = PrefixTree(min_jaccard)
    for row in sorted(tile.to_pylist(), key=sort_key):
        shingle_set = _to_ordered_set(row)
        if row["probes"]:
            tree.probe(shingle_set)
        if row["is_stored"]:
            tree.insert(shingle_set)
    links = dict(tree.links())
    return pa.table(
        {
            "node": pa.array(links.keys(), pa.int64()),
            "root": pa.array(links.values(), pa.int64()),
        }
    )


def _count_links_in_tile(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """For each probe-side set, count the documents of other similar sets whose first shared run is in this group."""
    tree = PrefixTree(min_jaccard)
    build_side = tile.filter(tile["is_stored"])
    probe_side = tile.filter(tile["probes"])
    doc_counts = dict(
        zip(build_side["label"].to_pylist(), build_side["copies"].to_pylist())
    )
    for row in build_side.to_pylist():
        tree.insert(_to_ordered_set(row))

    def count_matches(row: dict[str, Any]) -> int:
        matches = (
            other.label
            for other, first_shared in tree.similar(_to_ordered_set(row))
            if row["owner"][first_shared] == row["circle"]
        )
        return sum(doc_counts[label] for label in matches if label != row["label"])

    link_counts = pa.array(map(count_matches, probe_side.to_pylist()), pa.int64())
    return pa.table({"representative": probe_side["label"], "links": link_counts})
