"""Tests for the exact embedding similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stockalign.llm.vector_dedup import CellLayout, link_vectors
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import to_multiset, create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_deduplicate(embeddings, threshold):
    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= threshold) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_connected_components(
        len(normalized), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in enumerate(components)
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(3, 0.995), (6, 0.95), (64, 0.95)]
)
def test_links_match_brute_force_across_cells_and_tiles(spark, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.standard_normal((500, dimensions))
    borderline_vectors = base_vectors[:200] + 0.32 * rng.standard_normal(
        (200, dimensions)
    )
    dense_cluster = base_vectors[0] + 0.22 * rng.standard_normal((300, dimensions))
    embeddings = rng.permutation(
        np.vstack(
            [
                base_vectors,
                borderline_vectors,
                dense_cluster,
                base_vectors[[1] * 100],
                3 * base_vectors[:20],
            ]
        )
    )
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, enumerate(embeddings.tolist())
    ).repartition(3)
    layout = CellLayout(
        vectors_per_pivot=25, residents_per_tile=40, visitors_per_tile=150
    )
    assert to_multiset(link_vectors(vectors_df, threshold, layout)) == to_multiset(
        brute_force_deduplicate(embeddings, threshold)
    )


def test_handles_edge_case_vectors_ties_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    # The first two vectors have a cosine similarity of exactly 19/20.
    valid_vectors = [
        [1.0] * 20 + [0.0],
        [0.0] + [1.0] * 20,
        [1e300, 0.0],
        [1e-300, -0.0],
        [1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate([*valid_vectors, *invalid_vectors]),
        (2, valid_vectors[2]),
        (None, [1.0, 0.0]),
        (None, [1.0]),
    ]
    result_df = link_vectors(
        with_conflicting_columns(
            create_df(spark, VECTORS_SCHEMA, rows), "id", "vector", "kept", "node"
        )
    )
    expected_matches = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]
    assert to_multiset(result_df) == to_multiset(
        [
            *expected_matches,
            *((n, 0, n, True) for n in range(4, 18)),
            (None, 0, None, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert link_vectors(create_df(spark, VECTORS_SCHEMA, [])).isEmpty()
