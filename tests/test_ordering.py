"""Tests for running totals and order-dependent operators, using plain Python loops as the reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from stockalign import ParquetSources, Stock
from stockalign.operators.allocate import allocate, withdrawal_demands
from stockalign.operators.ordering import (
    with_running_and_grand_totals,
    with_running_totals,
)
from stockalign.operators.repairs import reclassification_moves
from stockalign.queries.regulation import regulation_convergence
from stockalign.schemas import ERP_LINES_SCHEMA
from stockalign.settings import DEFAULT_SETTINGS
from tests.support import to_multiset, configured, executions, create_df

AMOUNTS = st.decimals(-3, 9, places=1)


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_running_totals_are_independent_of_partition_count(spark, slices):
    rng = random.Random(slices)
    amounts = [None, -2, 1, 5]
    rows = [
        (rng.choice([None, None, "hot", "hot", f"g{n % 9}"]), n, rng.choice(amounts))
        for n in range(150)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_totals = accumulate(amount or 0 for *_, amount in group_rows)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(
                zip(group_rows, running_totals), start=1
            )
        ]

    df = create_df(spark, "g string, n int, amount int", rng.sample(rows, len(rows)))
    with configured(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        totals_df = with_running_totals(
            df, ["g"], [-col("n")], rank=lit(1), total=col("amount")
        )
        assert to_multiset(totals_df) == to_multiset(expected)


def test_identical_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=16).select(
        (col("id") * 0).alias("g"), (col("id") < 0).alias("v")
    )
    ranked_df = with_running_totals(duplicates_df, ["g"], ["v"], rank=lit(1))
    assert to_multiset(ranked_df.select("rank")) == to_multiset(zip(range(1, 40_001)))
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 10_000
    )


def test_partition_assignment_uses_binary_search_without_lambda_functions(
    spark, capsys
):
    with configured(spark, {"spark.sql.shuffle.partitions": "4096"}):
        with_running_totals(spark.range(8192), [], ["id"], rank=lit(1)).explain()
    plan = capsys.readouterr().out
    assert "lambdafunction" not in plan
    assert 12 <= plan.count("< _key#") <= 2 * 12


def test_running_totals_compute_and_shuffle_input_once(spark):
    df = spark.range(1000).withColumn("payload", col("id").cast("string"))
    with executions(spark) as sql_executions:
        with_running_totals(df, [], ["id"], rank=lit(1)).collect()
    plans = [execution.physicalPlanDescription() for execution in sql_executions]
    assert sum("Range" in plan for plan in plans) == 1
    shuffles = re.findall(
        r"\) Exchange\nInput .*payload.*\nArguments: (\w+)", "\n".join(plans)
    )
    assert set(shuffles) == {"shufflepartitionidpassthrough"}


def test_grand_totals_do_not_repartition_input_again(spark):
    df = create_df(spark, "n int, amount int", [(3, 5), (1, 2), (2, None), (4, -1)])
    totals_df = with_running_and_grand_totals(
        df, ["n"], rank=lit(1), total=col("amount")
    )
    assert (
        totals_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("shufflepartitionidpassthrough")
        == 1
    )
    assert to_multiset(totals_df.drop("amount")) == to_multiset(
        [(1, 1, 2, 4, 6), (2, 2, 2, 4, 6), (3, 3, 7, 4, 6), (4, 4, 6, 4, 6)]
    )


def allocate_withdrawals(spark, stocks, withdrawals):
    lines = [("S", item, None, "100", "STOCK", "A01", qty) for item, qty in stocks]
    schema = "sku string, lot string, category string, withdraw_100 decimal(18,6)"
    regulation_df = create_df(
        spark, schema, [("S", None, "STOCK", amount) for amount in withdrawals]
    )
    return to_multiset(
        allocate(
            withdrawal_demands(regulation_df), create_df(spark, ERP_LINES_SCHEMA, lines)
        ).select("sku_erp", "take")
    )


@pytest.mark.parametrize(
    ("withdrawals", "expected"),
    [
        ([7], [("X1", 5), ("X2", 2)]),
        ([20], [("X1", 5), ("X2", 5)]),
        ([4, 4, -3], [("X1", 5), ("X2", 3)]),
        (["5.5"], [("X1", 5), ("X2", 0.5)]),
        ([0, None], []),
    ],
)
def test_allocation_returns_expected_quantities(spark, withdrawals, expected):
    assert allocate_withdrawals(
        spark, [("X2", 5), ("X1", 5), ("X3", 0), ("X4", -2)], withdrawals
    ) == to_multiset(expected)


@given(
    st.lists(st.tuples(st.sampled_from("ab\uff5e\U0001f600"), AMOUNTS), min_size=40),
    st.integers(1, 120),
)
def test_allocation_matches_greedy_largest_first_reference(spark, stocks, demand):
    expected, remaining_demand = [], demand
    for item, qty in sorted(stocks, key=lambda line: (-line[1], line[0])):
        if (allocated_qty := min(qty, remaining_demand)) > 0:
            expected.append((item, allocated_qty))
            remaining_demand -= allocated_qty
    assert allocate_withdrawals(spark, stocks, [demand]) == to_multiset(expected)


@given(
    st.lists(
        st.tuples(st.sampled_from("aab"), AMOUNTS.map(lambda gap: gap - 3)), min_size=40
    )
)
def test_reclassification_moves_match_greedy_reference(spark, gaps):
    rows = [(sku, f"L{i:03}", "STOCK", gap) for i, (sku, gap) in enumerate(gaps)]
    expected = []
    for sku in "ab":
        remaining_gaps = {
            lot: gap
            for row_sku, lot, _, gap in sorted(rows, key=lambda row: -abs(row[3]))
            if row_sku == sku
        }
        for source_lot in remaining_gaps:
            for target_lot in remaining_gaps:
                if (
                    qty := min(-remaining_gaps[source_lot], remaining_gaps[target_lot])
                ) > 0:
                    expected.append(
                        (sku, source_lot, "STOCK", target_lot, "STOCK", qty)
                    )
                    remaining_gaps[source_lot] += qty
                    remaining_gaps[target_lot] -= qty
    comparison_df = create_df(
        spark, "sku string, lot string, category string, gap decimal(38,6)", rows
    )
    assert to_multiset(reclassification_moves(comparison_df)) == to_multiset(expected)


def apply_regulation_round(lines, category, wms_qty):
    """Apply one regulation round to a key's lines in place and return the quantity withdrawn.

    Simulates the ERP posting the update file.
    """
    demands = Counter()
    for item_type in {line["item_type"] for line in lines}:
        stock_by_depot = Counter()
        for line in lines:
            stock_by_depot[line["depot"]] += line["qty_erp"] * (
                line["item_type"] == item_type
            )
        surplus = max(stock_by_depot.total() - wms_qty, 0)
        depots_by_type = (
            {"A01": ["100", "150"], "A06": ["400"]}
            if category in ("STOCK", "NDISP")
            else {}
        )
        for depot in (
            ["200"] if category in ("DES", "DEF") else depots_by_type.get(item_type, [])
        ):
            amount = min(surplus, max(stock_by_depot[depot], 0))
            demands[depot] += amount
            surplus -= amount
    withdrawn_qty = 0
    for line in sorted(
        lines, key=lambda line: (-line["qty_erp"], line["sku_erp"], line["item_type"])
    ):
        allocated_qty = min(max(line["qty_erp"], 0), demands[line["depot"]])
        demands[line["depot"]] -= allocated_qty
        line["qty_erp"] -= int(allocated_qty)
        withdrawn_qty += int(allocated_qty)
    return withdrawn_qty


@pytest.mark.parametrize(("folder", "limit"), [("medium_dir", 5), ("odd_dir", 2)])
def test_regulation_convergence_matches_per_key_reference(
    request, spark, folder, limit
):
    data_dir = request.getfixturevalue(folder)
    stock = Stock(ParquetSources(spark, data_dir))
    wms_qty_by_key = defaultdict(Decimal)
    lines_by_key = defaultdict(list)
    for row in stock.wms_rows.collect():
        wms_qty_by_key[row.sku, row.lot, row.category] += row.qty_wms
    for row in stock.erp_lines.filter(
        col("depot").isin(*DEFAULT_SETTINGS.regulated_depots)
    ).collect():
        lines_by_key[row.sku, row.lot, row.category].append(row.asDict())

    withdrawals = {
        key: [
            apply_regulation_round(lines_by_key[key], key[2], qty) for _ in range(limit)
        ]
        for key, qty in wms_qty_by_key.items()
    }
    expected = [
        (*key, sum(map(bool, amounts)), amounts[0], sum(amounts))
        for key, amounts in withdrawals.items()
        if any(amounts)
    ]
    assert any(amounts[1] for amounts in withdrawals.values())
    assert to_multiset(regulation_convergence(spark, data_dir, limit)) == to_multiset(
        expected
    )
