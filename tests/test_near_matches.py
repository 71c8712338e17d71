"""Tests for fuzzy joins, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

import random
from itertools import product

from stockalign.operators.near_matches import find_adjacent_pairs, find_one_edit_pairs
from tests.support import (
    to_multiset,
    configured,
    executions,
    create_df,
    count_shuffled_rows,
)


def is_one_edit(first, second):
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second)) == 1
    shorter, longer = sorted([first, second], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_finds_one_edit_pairs_in_strings_of_any_length(spark):
    short_texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé\U0001f600", repeat=length)
    ]
    base = "".join(random.Random(0).choices("0123456789|", k=1500))
    long_texts = [
        base,
        base + "x",
        "x" + base[1:],
        base[:700] + base[701:],
        base[:-2] + "xy",
        base[:750] + "é" + base[750:],
    ]
    rows = [
        (row_id, block, text)
        for row_id, (block, text) in enumerate(
            product([None, "b"], short_texts + long_texts)
        )
    ]
    df = create_df(
        spark, "id long, block string, text string", [*rows, (-1, None, None)]
    )
    expected = [
        (a[0], b[0])
        for a, b in product(rows, rows)
        if a[1] == b[1] and is_one_edit(a[2], b[2])
    ]
    assert to_multiset(find_one_edit_pairs(df, df, ["block"], "text")) == to_multiset(
        expected
    )


def test_finds_one_edit_pairs_across_long_string_threshold(spark):
    texts = [
        "a" * length + suffix
        for length in range(125, 131)
        for suffix in ("", "b", "ba", "c")
    ]
    df = create_df(spark, "id long, text string", enumerate(texts))
    expected = [
        (a, b)
        for a, b in product(range(len(texts)), repeat=2)
        if is_one_edit(texts[a], texts[b])
    ]
    assert to_multiset(find_one_edit_pairs(df, df, [], "text")) == to_multiset(expected)


def test_short_code_shuffles_at_most_length_plus_one_rows_per_side(spark):
    df = create_df(
        spark,
        "id long, text string",
        [(row_id, f"L{row_id:08}") for row_id in range(100)],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), executions(
        spark
    ) as sql_executions:
        assert to_multiset(find_one_edit_pairs(df, df, [], "text")).total() == 100 * 18
    assert 0 < count_shuffled_rows(spark, sql_executions, by="pattern") <= 2 * 100 * 10


def test_finds_edit_at_any_position_in_very_long_string(spark):
    base = "".join(random.Random(0).choices("0123456789\n\U0001f600", k=100_000))
    positions = [0, 127, 128, 129, 50_000, 99_999]
    variants = [
        base[:pos] + inserted + base[pos + num_deleted :]
        for pos in positions
        for inserted, num_deleted in [("x", 0), ("x", 1), ("", 1)]
    ]
    candidates_df = create_df(
        spark,
        "id long, text string",
        enumerate([*variants, base, "x" + base[1:-1] + "x"]),
    )
    pairs_df = find_one_edit_pairs(
        create_df(spark, "id long, text string", [(-1, base)]),
        candidates_df,
        [],
        "text",
    )
    assert to_multiset(pairs_df) == to_multiset(
        (-1, row_id) for row_id in range(len(variants))
    )


def test_adjacent_pairs_join_each_row_to_its_neighbours_in_other_table(spark):
    rng = random.Random(0)
    rows = [
        (row_id, rng.choice(["a", "a", "b", None]), rng.randrange(30))
        for row_id in range(120)
    ]
    left, right = rows[:80], rows[80:]
    expected = set()
    for source_rows, other_rows in ((left, right), (right, left)):
        for row_id, block, value in source_rows:
            candidates = [(row[2], row[0]) for row in other_rows if row[1] == block]
            preceding = max(
                (candidate for candidate in candidates if candidate < (value, row_id)),
                default=None,
            )
            following = min(
                (candidate for candidate in candidates if candidate > (value, row_id)),
                default=None,
            )
            expected |= {
                tuple(sorted([row_id, neighbour[1]]))
                for neighbour in (preceding, following)
                if neighbour
            }
    dfs = [
        create_df(spark, "id long, block string, value int", side)
        for side in (left, right)
    ]
    assert to_multiset(find_adjacent_pairs(*dfs, [["block"]], "value")) == to_multiset(
        expected
    )
