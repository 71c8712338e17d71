"""End-to-end worked example on a small dataset, with hand-calculated results from extracts to update records."""

from __future__ import annotations

import pytest

from stockalign.operators.allocate import update_records
from stockalign.operators.audit import lots_missing_in_wms
from stockalign.operators.classify import categorize_erp, categorize_wms, flag_erp
from stockalign.operators.extract import extract_erp_stock
from stockalign.operators.reconcile import (
    reconcile,
    reconcile_by_key,
    reconcile_with_flags,
    find_residuals,
)
from stockalign.operators.regulate import regulate, regulate_legacy
from stockalign.operators.standardize import standardize_erp, standardize_wms
from stockalign.schemas import SOURCE_SCHEMAS
from stockalign.settings import (
    DEFAULT_SETTINGS,
    NO_LOT,
    WITH_LOT,
    CategoryRule,
    Flow,
    WithdrawalRule,
)
from tests.support import to_multiset, create_df

WITHDRAWAL_COLUMNS = [
    "withdraw_100",
    "withdraw_150",
    "withdraw_400",
    "withdraw_200",
    "withdraw_total",
]


@pytest.fixture(scope="module")
def erp(spark):
    extract_df = create_df(
        spark,
        "item string, item_type string, depot string, loc string, lot string, qty string, alias_sku string",
        [
            (" A ", "A01", "100", "STOCK", " L1 ", "10", "N/A"),
            ("A", "A01", "150", "STOCK", "L1", "8", "N/A"),
            ("B1", "A06", "400", "STOCK", "", "7", "B"),
            ("B2", "A06", "400", "STOCK", None, "5", "B"),
            ("C", "A01", "100", "NDISP", "L2", "9", ""),
            ("D", "A01", "200", "DEF", "L3", "6", "N/A"),
            ("E", "A01", "100", "STOCK", "L4", "4", "N/A"),
            ("F", None, "100", "REJET", "N/A", "x", "N/A"),
            ("G", "A01", "100", "STOCK", "L5", "3", "N/A"),
            ("H1", "A01", "100", "STOCK", "L6", "2", "H"),
            ("H2", "A06", "400", "STOCK", "L6", "3", "H"),
        ],
    )
    orders_df = create_df(
        spark,
        SOURCE_SCHEMAS["erp_po"],
        [("150", "L1"), ("150", "L1"), ("150", "L4 "), ("150", None)],
    )
    return flag_erp(standardize_erp(extract_df), orders_df)


@pytest.fixture(scope="module")
def wms(spark):
    extract_df = create_df(
        spark,
        "sku string, quality string, qty decimal(18,6), lot string",
        [
            ("A", "STD", 5, "L1"),
            ("B", "STD", 1, ""),
            ("B", "STD", 2, "nan"),
            ("C", "CAT", 4, "L2"),
            ("C", "RET", 5, "L2"),
            ("D", "DEF", 2, "L3"),
            ("G", "STD", 5, "L5"),
            ("H", "STD", 5, "L6"),
            ("Z", "XXX", 1, None),
        ],
    )
    return categorize_wms(standardize_wms(extract_df))


def test_extract_fans_out_per_alias_and_duplicate_aliases_multiply_qty(spark):
    locations = [
        (item, depot, "STOCK", None, 4)
        for item in ("A", "B", None)
        for depot in ("100", "301", None)
    ]
    aliases = [
        (item, 3, "WMS", alias)
        for item, alias in [("A", "X"), ("A", "Y"), ("B", "Z"), ("B", "Z"), (None, "N")]
    ]
    tables = {
        "erp_location": locations,
        "erp_alias": aliases,
        "erp_item": [("A", "A01"), (None, "A06")],
    }
    extract_df = extract_erp_stock(
        *(create_df(spark, SOURCE_SCHEMAS[name], rows) for name, rows in tables.items())
    )
    assert to_multiset(
        extract_df.select("item", "item_type", "qty", "alias_sku")
    ) == to_multiset(
        [
            ("A", "A01", 4, "X"),
            ("A", "A01", 4, "Y"),
            ("B", None, 8, "Z"),
            (None, None, 4, "N/A"),
        ]
    )


def test_flags_mark_depot_400_and_exact_purchase_order_matches(erp):
    assert erp.count() == 11
    assert to_multiset(
        erp.filter("in_flagged_depot = 1").select("sku_erp")
    ) == to_multiset(zip(["B1", "B2", "H2"]))
    assert to_multiset(erp.filter("is_po_lot = 1").select("sku_erp")) == to_multiset(
        zip(["A", "A"])
    )


def test_category_uses_first_matching_rule_and_defaults_to_location(erp):
    rules = [
        CategoryRule(("200",), "DEF", "SCRAP"),
        CategoryRule(("200",), "DEF", "LATER"),
    ]
    categorized_df = categorize_erp(erp.filter("sku IN ('C', 'D')"), rules)
    assert to_multiset(categorized_df.select("loc", "category")) == to_multiset(
        [("NDISP", "NDISP"), ("DEF", "SCRAP")]
    )


def test_reconciliation(erp, wms):
    assert to_multiset(
        reconcile(wms, erp, DEFAULT_SETTINGS.reconciled_depots, DEFAULT_SETTINGS.flows)
    ) == to_multiset(
        [
            ("A", "L1", "STD", "A01", "STOCK", 5, 10, 8, 0, 18, -13),
            ("B", None, None, "A06", "STOCK", 3, 0, 0, 12, 12, -9),
            ("C", "L2", "CAT", "A01", "NDISP", 4, 9, 0, 0, 9, -5),
            ("C", "L2", "RET", "A01", "NDISP", 5, 9, 0, 0, 9, -4),
            ("D", "L3", "DEF", None, "DEF", 2, 0, 0, 0, 0, 2),
            ("G", "L5", "STD", "A01", "STOCK", 5, 3, 0, 0, 3, 2),
            ("H", "L6", "STD", "A01", "STOCK", 5, 2, 0, 0, 2, 3),
            ("H", "L6", "STD", "A06", "STOCK", 5, 0, 0, 3, 3, 2),
            ("Z", None, None, None, "UNMAPPED", 1, 0, 0, 0, 0, 1),
        ]
    )


def test_flow_aggregates_both_sides_and_zero_fills_depots_without_stock(erp, wms):
    flow = Flow(WITH_LOT, ("sku", "lot"), sum_wms=True, split_by=())
    reconciled_df = reconcile(wms, erp, ["100", "400", "999"], [flow]).filter(
        "sku IN ('C', 'H')"
    )
    assert to_multiset(reconciled_df) == to_multiset(
        [
            ("C", "L2", None, None, None, 9, 9, 0, 0, 9, 0),
            ("H", "L6", None, None, None, 5, 2, 3, 0, 5, 0),
        ]
    )


def test_residuals_and_missing_lots(erp, wms):
    assert to_multiset(
        find_residuals(erp, wms, DEFAULT_SETTINGS.residual_flows)
    ) == to_multiset(
        [
            ("E", "E", "L4", "100", "STOCK", 4, "NO_MATCH_WITH_LOT"),
            ("F", "F", None, "100", "REJET", 0, "NO_MATCH_NO_LOT"),
        ]
    )
    assert to_multiset(
        find_residuals(erp, wms, [Flow(NO_LOT, ("category",))]).select("sku")
    ) == to_multiset([("F",)])
    assert to_multiset(lots_missing_in_wms(erp, wms)) == to_multiset([("L4",)])


def test_regulation_and_update_records(erp, wms):
    regulation_df = regulate(
        reconcile_by_key(wms, erp, DEFAULT_SETTINGS.regulated_depots),
        DEFAULT_SETTINGS.withdrawal_rules,
    )
    assert to_multiset(
        regulation_df.select("sku", "item_type", "surplus", *WITHDRAWAL_COLUMNS)
    ) == to_multiset(
        [
            ("A", "A01", 13, 10, 3, None, None, 13),
            ("B", "A06", 9, None, None, 9, None, 9),
            ("C", "A01", 0, 0, 0, None, None, 0),
            ("D", "A01", 4, None, None, None, 4, 4),
            ("G", "A01", 0, 0, 0, None, None, 0),
            ("H", "A01", 0, 0, 0, None, None, 0),
            ("H", "A06", 0, None, None, 0, None, 0),
            ("Z", None, 0, None, None, None, None, 0),
        ]
    )
    assert to_multiset(
        update_records(regulation_df, erp, DEFAULT_SETTINGS.record_constants)
    ) == to_multiset(
        [
            (100, "100", "A", "STOCK", "L1", 10, 2, "ECART", "X01"),
            (100, "150", "A", "STOCK", "L1", 3, 2, "ECART", "X01"),
            (100, "200", "D", "DEF", "L3", 4, 2, "ECART", "X01"),
            (100, "400", "B1", "STOCK", "", 7, 2, "ECART", "X01"),
            (100, "400", "B2", "STOCK", "", 2, 2, "ECART", "X01"),
        ]
    )


def test_legacy_regulation_withdraws_on_erp_shortage(erp, wms):
    legacy_df = regulate_legacy(
        reconcile(wms, erp, DEFAULT_SETTINGS.regulated_depots, DEFAULT_SETTINGS.flows),
        DEFAULT_SETTINGS.withdrawal_rules,
    )
    assert to_multiset(
        legacy_df.filter("sku IN ('A', 'D', 'H')").select(
            "sku", "gap", *WITHDRAWAL_COLUMNS
        )
    ) == to_multiset(
        [
            ("A", -13, -13, 0, None, None, -13),
            ("D", -4, None, None, None, -4, -4),
            ("H", 3, 2, 1, None, None, 3),
            ("H", 2, None, None, 2, None, 2),
        ]
    )
    records_df = update_records(legacy_df, erp, DEFAULT_SETTINGS.record_constants)
    assert to_multiset(records_df.select("WHLO", "ITNO", "STQI")) == to_multiset(
        [("100", "G", 2), ("100", "H1", 2), ("400", "H2", 2)]
    )


def test_flag_rules_withdraw_purchase_order_lots_from_order_depot_first(erp, wms):
    regulation_df = regulate(
        reconcile_with_flags(wms, erp, DEFAULT_SETTINGS.regulated_depots),
        DEFAULT_SETTINGS.flag_rules,
    )
    assert to_multiset(
        regulation_df.filter("surplus > 0").select("sku", *WITHDRAWAL_COLUMNS)
    ) == to_multiset(
        [
            ("A", 5, 8, None, None, 13),
            ("B", 0, 0, 9, None, 9),
            ("D", None, None, None, 4, 4),
        ]
    )


def test_only_first_matching_withdrawal_rule_applies(erp, wms):
    rules = [
        WithdrawalRule(("STOCK",), ("150",)),
        WithdrawalRule(("STOCK",), ("100", "150")),
    ]
    regulation_df = regulate(
        reconcile_by_key(wms, erp, DEFAULT_SETTINGS.regulated_depots), rules
    ).filter("sku = 'A'")
    assert to_multiset(
        regulation_df.select("withdraw_150", "withdraw_100", "withdraw_total")
    ) == to_multiset([(8, None, 8)])


def test_rule_with_unreconciled_depot_is_rejected(erp, wms):
    with pytest.raises(ValueError, match="stock_200"):
        regulate(
            reconcile_by_key(wms, erp, DEFAULT_SETTINGS.reconciled_depots),
            DEFAULT_SETTINGS.withdrawal_rules,
        )


@pytest.mark.parametrize(
    "lacking", [["sku"], ["lot"], ["category"], WITHDRAWAL_COLUMNS[:-1]]
)
def test_update_records_rejects_regulation_with_missing_columns(erp, wms, lacking):
    regulation_df = regulate(
        reconcile_by_key(wms, erp, DEFAULT_SETTINGS.regulated_depots),
        DEFAULT_SETTINGS.withdrawal_rules,
    )
    with pytest.raises(ValueError, match="the regulation"):
        update_records(
            regulation_df.drop(*lacking), erp, DEFAULT_SETTINGS.record_constants
        )
