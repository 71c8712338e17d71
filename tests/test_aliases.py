"""Tests for alias families and chain resolution on graphs with long paths, cycles and a high-degree node."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from stockalign.operators.aliases import alias_families, resolve_chains
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def links():
    rng = random.Random(1)
    chain = list(pairwise(f"c{i:03}" for i in range(130)))
    cycle_with_tail = [*pairwise(f"l{i}" for i in range(20)), ("l19", "l12")]
    hub_edges = [(f"spoke{i}", "hub") for i in range(300)]
    random_edges = [
        (f"t{rng.randrange(150)}", f"t{rng.randrange(150)}") for _ in range(110)
    ]
    special_cases = [
        ("self", "self"),
        ("x", "x"),
        ("x", "\uff5e"),
        ("x", "\U0001f600"),
        chain[0],
    ]
    return chain + cycle_with_tail + hub_edges + random_edges + special_cases


def test_families_match_connected_components(spark, links):
    families = {}
    for edge in links:
        component = set(edge).union(*(families.get(code, ()) for code in edge))
        families.update(dict.fromkeys(component, component))
    expected = [(code, min(family), len(family)) for code, family in families.items()]
    assert to_multiset(
        alias_families(create_df(spark, "item string, alias string", links))
    ) == to_multiset(expected)


def test_resolves_chains_by_following_smallest_alias(spark, links):
    successors = {
        item: alias for item, alias in sorted(links, reverse=True) if item != alias
    }
    expected = []
    for item, successor in successors.items():
        code, hops = item, 0
        while code in successors and hops <= len(successors):
            code, hops = successors[code], hops + 1
        expected.append(
            (
                item,
                successor,
                *(
                    (None, None, "LOOP")
                    if code in successors
                    else (code, hops, "RESOLVED")
                ),
            )
        )
    assert to_multiset(
        resolve_chains(create_df(spark, "item string, alias string", links))
    ) == to_multiset(expected)
