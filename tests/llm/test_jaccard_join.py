"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs reference. The texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import pytest

from stockalign.llm.jaccard_join import drop_near_duplicates, link_documents
from stockalign.llm.prefix_tree import OrderedSet, PrefixTree
from stockalign.llm.queries import near_duplicate_documents
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    prose,
    reference_connected_components,
    read_column,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df


def find_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if (overlap := len(x & y)) and 100 * overlap >= percent * len(x | y)
    ]


def find_components(sets, percent):
    return reference_connected_components(len(sets), find_similar_pairs(sets, percent))


def shingles(text, width=5):
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_deduplicate(texts, percent=80, width=5):
    sets = [shingles(text, width) for text in texts]
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(find_components(sets, percent))
    ]


def generate_near_duplicates():
    """Generate clusters near the similarity threshold, a long transitive chain, and many texts sharing a passage."""
    rng, texts = random.Random(0), []
    for seed, cluster_size in enumerate([120, 20, 8, 5, 3, 2, 2, 2]):
        original = generate_words(seed, rng.randrange(70, 120))
        for _ in range(cluster_size):
            variant = original[: len(original) - rng.randrange(6)]
            for _ in range(rng.randint(1, 3)):
                variant[rng.randrange(len(variant))] = rng.choice(["left", "right"])
            texts.append(" ".join(variant))
    chain_words = generate_words(50, 200)
    shared_passage = " ".join(generate_words(51, 60))
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        f"{shared_passage} {' '.join(generate_words(seed, seed % 25))}"
        for seed in range(100, 150)
    ]
    texts += [texts[0].upper()] * 40
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("percent", "width", "block_load"), [(80, 5, 100_000), (80, 5, 1500), (65, 8, 3000)]
)
def test_components_match_brute_force_regardless_of_block_load(
    spark, percent, width, block_load
):
    texts = generate_near_duplicates()
    expected = brute_force_deduplicate(texts, percent, width)
    assert 15 < sum(row[3] for row in expected) < 200
    result = link_documents(
        create_documents_df(spark, texts).repartition(3),
        percent / 100,
        width,
        block_load,
    )
    assert to_multiset(result) == to_multiset(expected)


def test_excerpt_links_to_its_only_match_in_largest_component_of_split_candidate_group(
    spark,
):
    base_words = [f"word{i}" for i in range(100)]
    variants = [
        [*base_words, *(f"note{variant_id}x{i}" for i in range(8))]
        for variant_id in range(120)
    ]
    texts = [
        " ".join(words)
        for words in [*variants, [*base_words, "end"], base_words[:83], base_words[17:]]
    ]
    assert [
        pair
        for pair in find_similar_pairs(list(map(shingles, texts)), 80)
        if pair[1] > 120
    ] == [(120, 121), (120, 122)]
    assert to_multiset(
        link_documents(create_documents_df(spark, texts), block_load=500)
    ) == to_multiset(brute_force_deduplicate(texts))


@pytest.mark.parametrize("block_load", [100_000, 4000])
def test_link_counts_match_brute_force_regardless_of_block_load(spark, block_load):
    texts = [*generate_near_duplicates(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    link_counts = Counter(
        chain.from_iterable(find_similar_pairs(list(map(shingles, texts)), 80))
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "links", "copies"
    ).repartition(3)
    result = link_documents(docs, block_load=block_load, count_links=True).select(
        "doc_id", "n_links"
    )
    assert to_multiset(result) == to_multiset(
        [(None, 0), *((doc_id, link_counts[doc_id]) for doc_id in range(len(texts)))]
    )


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force_deduplicate(read_column(small_dir, "documents", "text"))
    assert to_multiset(near_duplicate_documents(spark, small_dir)) == to_multiset(
        expected
    )


def test_handles_edge_case_texts_and_similarity_exactly_at_threshold(spark):
    at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    below_threshold = ["k l m n o p q", "k l m n o p q r"]
    texts = [
        *at_threshold,
        *below_threshold,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " end",
        "É",
        "é",
        "One",
    ]
    expected = brute_force_deduplicate(texts)
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    assert to_multiset(
        link_documents(create_documents_df(spark, texts))
    ) == to_multiset(expected)


def test_handles_null_and_ambiguous_ids_duplicate_rows_and_conflicting_columns(spark):
    text, other_text = prose(1), prose(2)
    rows = [
        (None, text),
        (None, text),
        (-5, text),
        (-5, text),
        (2**62, text + " more"),
        (7, text),
        (7, other_text),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "doc", "kept", "place"
    )
    expected = [
        (None, 76, None, True),
        (-5, 76, -5, True),
        (2**62, 77, -5, False),
        (7, 76, 7, True),
    ]
    assert to_multiset(link_documents(docs)) == to_multiset(expected)
    retained_rows = [(None, text), (None, text), (-5, text), (7, text), (7, other_text)]
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        row + ("extra",) * 4 for row in retained_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert link_documents(create_documents_df(spark, [])).isEmpty()
    assert link_documents(create_documents_df(spark, []), count_links=True).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_components_match_brute_force(seed):
    rng = random.Random(seed)
    weights = [rng.randint(1, 4) for _ in range(12)]
    tree = PrefixTree(Fraction(7, 10))
    sets = []
    for set_id in range(40):
        runs, num_unique = sorted(
            rng.sample(range(12), rng.randint(1, 10))
        ), rng.randrange(3)
        sets.append(
            {(run, n) for run in runs for n in range(weights[run])}
            | {(-set_id - 1, n) for n in range(num_unique)}
        )
        ordered_set = OrderedSet(
            set_id,
            len(sets[-1]),
            [(0, run) for run in runs],
            [weights[run] for run in runs],
        )
        tree.probe(ordered_set)
        tree.insert(ordered_set)
    roots = dict(tree.links())
    assert [roots.get(set_id, set_id) for set_id in range(40)] == find_components(
        sets, 70
    )
