"""Alignment invariants that hold for any input data and settings."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockalign import AlignmentRun, ParquetSources, Settings, Stock
from stockalign.operators.reconcile import find_residuals, with_gap
from stockalign.operators.regulate import regulate
from stockalign.operators.relational import semi_join
from stockalign.plans.alignment import ALL_STAGES, UPDATE_FILE
from stockalign.queries.data_quality import extract_fanout_audit
from stockalign.queries.regulation import surplus_breakdown
from stockalign.queries.steps import update_records
from stockalign.schemas import STOCK_KEY, QUANTITY, columns
from stockalign.settings import DEFAULT_SETTINGS, RecordConstants, WithdrawalRule
from tests.support import to_multiset, create_df, write_tables

AMOUNTS = st.decimals(-5, 12, places=1)


@given(
    st.lists(st.tuples(AMOUNTS, AMOUNTS, AMOUNTS, AMOUNTS), min_size=100),
    st.permutations("abc"),
)
def test_withdrawals_follow_depot_priority_and_are_capped_by_stock(
    spark, rows, priority
):
    expected = []
    for qty_wms, *stocks in rows:
        remaining, withdrawn_by_depot = max(sum(stocks) - qty_wms, 0), {}
        for depot in priority:
            withdrawn_by_depot[depot] = min(
                remaining, max(stocks["abc".index(depot)], 0)
            )
            remaining -= withdrawn_by_depot[depot]
        expected.append(
            (
                qty_wms,
                *stocks,
                *(withdrawn_by_depot[depot] for depot in "abc"),
                sum(withdrawn_by_depot.values()),
            )
        )

    schema = columns(
        **dict.fromkeys(["qty_wms", "stock_a", "stock_b", "stock_c"], QUANTITY)
    )
    reconciled_df = with_gap(
        create_df(spark, schema, rows).withColumn("category", lit("X")), "abc"
    )
    regulation_df = regulate(reconciled_df, [WithdrawalRule(("X",), tuple(priority))])
    withdrawal_columns = ["withdraw_a", "withdraw_b", "withdraw_c", "withdraw_total"]
    assert to_multiset(
        regulation_df.select(*schema.names, *withdrawal_columns)
    ) == to_multiset(expected)


def test_every_erp_line_is_either_matched_or_residual(spark, odd_dir):
    stock = Stock(ParquetSources(spark, odd_dir)).with_both_pinned()
    residuals_df = find_residuals(
        stock.erp_lines, stock.wms_rows, DEFAULT_SETTINGS.residual_flows
    ).drop("residual_reason")
    erp_df = stock.erp_lines.select(residuals_df.columns)
    assert to_multiset(residuals_df) + to_multiset(
        semi_join(erp_df, stock.wms_rows, STOCK_KEY)
    ) == to_multiset(erp_df)


def test_fanout_audit_accounts_for_all_overcounted_stock(spark, small_dir):
    sources = ParquetSources(spark, small_dir)
    booked_df = sources.read("erp_location").filter(
        ~col("depot").isin(*DEFAULT_SETTINGS.excluded_depots)
    )
    difference_df = (
        Stock(sources)
        .erp_lines.select("qty_erp")
        .union(booked_df.select(-col("qty")))
        .agg(F.sum("qty_erp"))
    )
    assert (
        to_multiset(extract_fanout_audit(spark, small_dir).agg(F.sum("phantom_qty")))
        == to_multiset(difference_df)
        != to_multiset([(0,)])
    )


def test_surplus_components_sum_to_total_surplus(spark, small_dir):
    components_sum_expr = (
        "not_in_wms + type_split + no_rule + depot_short + truncated + exported"
    )
    assert (
        surplus_breakdown(spark, small_dir)
        .filter(f"abs({components_sum_expr} - surplus) > 1e-9")
        .isEmpty()
    )


def test_alignment_supports_custom_business_codes_via_settings(spark, tmp_path):
    settings = Settings(
        excluded_depots=("closed",),
        alias_type=9,
        alias_qualifier="HALL",
        activity="OWN",
        stock_types=("free",),
        order_depot="south",
        flagged_depots=("north",),
        quality_categories={"good": "SHELF"},
        unmapped_category="OTHER",
        reconciled_depots=("north",),
        regulated_depots=("north", "south"),
        withdrawal_rules=(WithdrawalRule(("SHELF",), ("south", "north")),),
        record_constants=RecordConstants(7, 1, "COUNT", "R9"),
    )
    source_dir = write_tables(
        tmp_path / "sources",
        erp_location=[
            ("I", depot, "SHELF", "L", qty)
            for depot, qty in [("north", 6), ("south", 2), ("closed", 50)]
        ],
        erp_alias=[("I", 9, "HALL", "W"), ("I", 3, "WMS", "X")],
        erp_po=[("south", "L")],
        wms_unit=[
            ("OWN", "S", "free", "W", "good", "L", 5),
            ("OWN", "S", "free", "W", "STD", "L", 1),
            ("ACT", "S", "020", "W", "good", "L", 40),
        ],
    )
    run = AlignmentRun(
        ParquetSources(spark, source_dir), str(tmp_path / "run"), settings
    )
    run.run(ALL_STAGES)
    flags_df = run.read("erp_preprocessing").select(
        "depot", "in_flagged_depot", "is_po_lot"
    )
    assert to_multiset(flags_df) == to_multiset([("north", 1, 1), ("south", 0, 1)])
    gaps_df = run.read("stock_reconciliation").select("category", "stock_north", "gap")
    assert to_multiset(gaps_df) == to_multiset([("SHELF", 6, -1), ("OTHER", 0, 1)])
    assert to_multiset(run.read(UPDATE_FILE)) == to_multiset(
        [
            (7, "south", "I", "SHELF", "L", 2, 1, "COUNT", "R9"),
            (7, "north", "I", "SHELF", "L", 1, 1, "COUNT", "R9"),
        ]
    )
