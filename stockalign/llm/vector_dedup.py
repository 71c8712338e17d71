"""Near-duplicate detection for embeddings, using an exact range join on L2-normalized vectors.

Pivots partition the unit sphere into Voronoi cells, and a vector's home cell is that of its nearest
pivot. Matching vectors lie within a radius r of each other. If their home cells differ, the segment
between them crosses the bisector of the two pivots, so by the triangle inequality one of them is
within r / 2 of it. Each vector therefore probes every cell whose boundary is that close, and each
cell independently compares its home vectors (residents) with its probe vectors (visitors).

The choice of pivots affects only performance. Pruning works best on clustered data; on vectors
distributed uniformly in many dimensions, any exact join stays close to quadratic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from stockalign.llm.columns import expand_struct
from stockalign.llm.workers import batch_udf
from stockalign.operators.graph import connected_components
from stockalign.operators.relational import alias_columns
from stockalign.scratch import materialize, materialize_with_metric
from stockalign.session import get_shuffle_partitions

# Tolerances so that rounding never skips a cell or drops a pair whose similarity is exactly the threshold.
_BOUNDARY_SLACK, _COSINE_SLACK = 1e-6, 1e-14
_ROWS_PER_MATMUL = 128
_TILE_KEY = ("cell", "tile", "dimensions")
_FINGERPRINT_COLUMNS = ["first_hash", "second_hash"]


@dataclass(frozen=True)
class CellLayout:
    """Partitioning settings for the join. They affect performance only, never the result."""

    vectors_per_pivot: int = 1024
    max_pivots: int = 4096
    # Approximate number of home and probe vectors per tile, regardless of cell skew.
    residents_per_tile: int = 4096
    visitors_per_tile: int = 16384


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    layout: CellLayout = CellLayout(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least the threshold.

    Returns one row per distinct integer id, dropping the other input columns and adding ``n_links``
    (the number of directly linked vectors), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (true for that smallest id). Identical vectors are deduplicated before the
    join and tasks emit only counts and spanning trees, so large duplicate groups never expand into pairs.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Neither are vectors of different lengths. Rows sharing an id are reduced to their greatest valid
    vector. Rows with a null id collapse into a single unlinked row, which is kept.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"a cosine threshold lies between -1 and 1, not at {threshold}"
        )
    vector_id = col(id_col).cast("long")
    vector = col(vector_col)
    valid_vector = when(vector_id.isNotNull() & _is_finite_nonzero(vector), vector)
    rows = vectors.groupBy(vector_id.alias("id")).agg(
        F.max(valid_vector).alias("vector")
    )
    # Duplicates join back to their node on a 128-bit fingerprint, which avoids shuffling the vectors again.
    rows = materialize(
        rows.withColumns(
            {name: xxhash64(lit(name), "vector") for name in _FINGERPRINT_COLUMNS}
        )
    )
    valid_rows = rows.filter("vector IS NOT NULL")
    deduplicated = valid_rows.groupBy(*_FINGERPRINT_COLUMNS, "vector").agg(
        *alias_columns(node=F.min("id"), copies=count("*"))
    )
    nodes, num_nodes = materialize_with_metric(deduplicated, count("*"))

    tiles = _replicate_to_tiles(
        materialize(
            _assign_cells(
                nodes.drop(*_FINGERPRINT_COLUMNS), num_nodes, threshold, layout
            )
        ),
        layout,
    )
    # Tiles are small but CPU-heavy, so set the partition count explicitly to stop Spark from coalescing them.
    per_tile = tiles.repartition(
        get_shuffle_partitions(vectors.sparkSession), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    matches = materialize(
        per_tile.applyInArrow(
            lambda tile: _join_tile(tile, threshold), "node long, root long, links long"
        )
    )
    components = connected_components(
        matches.filter("node != root").select("node", "root")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked = materialize(
        nodes.drop("vector").join(link_counts.join(components, "node"), "node", "left")
    )

    component = coalesce("component", "node", "id")
    output_cols = alias_columns(
        n_links=coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1,
        component_id=component,
        kept=component.eqNullSafe(col("id")),
    )
    return (
        rows.drop("vector")
        .join(linked, _FINGERPRINT_COLUMNS, "left")
        .select(col("id").alias(id_col), *output_cols)
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def _normalize_to_width(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to ``width``. Resizing never increases distances."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        matrix[lengths == length, :length] = _normalize_vectors(
            vectors.filter(lengths == length)
        )[:, :width]
    return matrix


def _choose_pivots(nodes: DataFrame, max_pivots: int, threshold: float) -> np.ndarray:
    """Deterministically sample up to ``max_pivots`` normalized vectors, excluding near-duplicates."""
    sample = (
        nodes.orderBy(xxhash64("vector"), "node")
        .limit(max_pivots)
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(sample):
        return np.ones((1, 1))
    candidates = _normalize_to_width(
        sample, pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    )
    is_distinct = [
        not (candidates[:i] @ pivot >= threshold).any()
        for i, pivot in enumerate(candidates)
    ]
    return candidates[is_distinct]


def _assign_cells(
    nodes: DataFrame, num_nodes: int, threshold: float, layout: CellLayout
) -> DataFrame:
    """Add each vector's ``home`` cell and the cells it probes (``visits``), which include the home cell."""
    spark = nodes.sparkSession
    num_pivots = min(math.ceil(num_nodes / layout.vectors_per_pivot), layout.max_pivots)
    pivots = spark.sparkContext.broadcast(_choose_pivots(nodes, num_pivots, threshold))
    find_cells = partial(_find_cells, radius=math.sqrt(2 - 2 * threshold))

    def assign_batch(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _ROWS_PER_MATMUL)
        return pa.concat_arrays(
            [
                find_cells(vectors.slice(start, _ROWS_PER_MATMUL), pivots.value)
                for start in starts
            ]
        )

    return expand_struct(
        nodes, batch_udf(spark, assign_batch, "home long, visits array<long>")("vector")
    )


def _find_cells(vectors: pa.Array, pivots: np.ndarray, radius: float) -> pa.StructArray:
    sq_norms = np.einsum("ij,ij->i", pivots, pivots)
    # Half the squared distance to each pivot, minus a term that is constant across pivots.
    distance_scores = (
        sq_norms / 2 - _normalize_to_width(vectors, pivots.shape[1]) @ pivots.T
    )
    home = distance_scores.argmin(axis=1)
    pivot_distances = np.sqrt(
        np.maximum(sq_norms[home, None] + sq_norms - 2 * pivots[home] @ pivots.T, 0)
    )
    # The margin divided by the distance between two pivots is the distance to their bisector.
    margin = distance_scores - distance_scores.min(axis=1, keepdims=True)
    is_near = margin <= pivot_distances * radius / 2 + _BOUNDARY_SLACK
    probe_cells = pa.ListArray.from_arrays(
        np.append(0, is_near.sum(axis=1).cumsum()), is_near.nonzero()[1].copy()
    )
    return pa.StructArray.from_arrays([pa.array(home), probe_cells], ["home", "visits"])


def _replicate_to_tiles(assigned: DataFrame, layout: CellLayout) -> DataFrame:
    """Split each cell into a grid of tiles, replicating home vectors across a row and probes down a column."""
    probes = assigned.select(
        "node", "copies", "vector", "home", explode("visits").alias("cell")
    )
    grid_shape = alias_columns(
        rows=ceil(count_if(col("home") == col("cell")) / layout.residents_per_tile),
        columns=ceil(count("*") / layout.visitors_per_tile),
    )
    # Small enough to broadcast: at most one row per pivot.
    grids = broadcast(probes.groupBy("cell").agg(*grid_shape).filter("rows > 0"))

    def hash_to_bucket(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    home_rows = assigned.withColumn("cell", col("home")).join(grids, "cell")
    home_rows = home_rows.select(
        "*",
        *alias_columns(row=hash_to_bucket("rows"), column=explode_buckets("columns")),
    )
    probes = probes.join(grids, "cell").select(
        "*",
        *alias_columns(row=explode_buckets("rows"), column=hash_to_bucket("columns")),
    )
    tile_cols = alias_columns(
        tile=col("row") * col("columns") + col("column"), dimensions=size("vector")
    )
    combined = home_rows.unionByName(probes, allowMissingColumns=True)
    return combined.select(
        "cell", *tile_cols, "node", "copies", "vector", "home", "visits"
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked row count and smallest connected node for each vector with a match in this tile."""
    is_home = pc.is_valid(tile["visits"]).to_numpy()
    home_rows = np.flatnonzero(is_home)
    probe_rows = np.flatnonzero(~is_home)
    nodes, node_index = np.unique(tile["node"].to_numpy(), return_inverse=True)
    home_cells = tile["home"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _normalize_vectors(tile["vector"])
    probe_cells = tile["visits"].combine_chunks()
    probe_keys = (
        probe_cells.flatten().to_numpy() * len(tile)
        + probe_cells.value_parent_indices().to_numpy()
    )

    probe_rows = probe_rows[
        _may_link(unit_vectors[probe_rows], unit_vectors[home_rows], threshold)
    ]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    home_matrix = unit_vectors[home_rows].T
    for start in range(0, len(probe_rows), _ROWS_PER_MATMUL):
        batch = probe_rows[start : start + _ROWS_PER_MATMUL]
        matches = np.flatnonzero(
            unit_vectors[batch] @ home_matrix >= threshold - _COSINE_SLACK
        )
        probe_idx = batch[matches // len(home_rows)]
        home_idx = home_rows[matches % len(home_rows)]
        # Vectors that probe each other's home cells match twice, so count the pair only once.
        is_counted = (node_index[probe_idx] < node_index[home_idx]) | ~np.isin(
            home_cells[probe_idx] * len(tile) + home_idx, probe_keys
        )
        probe_idx = probe_idx[is_counted]
        home_idx = home_idx[is_counted]
        np.add.at(link_counts, node_index[probe_idx], copies[home_idx])
        np.add.at(link_counts, node_index[home_idx], copies[probe_idx])
        roots = _merge_components(roots, node_index[probe_idx], node_index[home_idx])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _may_link(
    probes: np.ndarray, home_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag probes that may match a home vector, using float32 with a margin above its worst-case rounding error."""
    probes = probes.astype(np.float32)
    home_vectors = home_vectors.astype(np.float32).T
    max_similarity = np.empty(len(probes))
    for start in range(0, len(probes), _ROWS_PER_MATMUL):
        batch = slice(start, start + _ROWS_PER_MATMUL)
        max_similarity[batch] = (probes[batch] @ home_vectors).max(
            axis=1, initial=-np.inf
        )
    return max_similarity >= threshold - (len(home_vectors) + 2) * float(
        np.finfo(np.float32).eps
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return the smallest member of each element's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
