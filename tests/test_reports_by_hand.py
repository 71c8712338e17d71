"""Report tests on a small synthetic dataset. All expected rows are calculated by hand.

sku  ERP                                     WMS                         scenario
A    L1: 10 in depot 100, 8 in 150           L1: 3 + 2 at two sites      surplus of 13
B    items B1 7 and B2 5, no lot, in 400     3                           surplus of 9
C    L2 STOCK: 9                             L2: 9, returned             category mismatch
D    L3: 6                                   L33: 6                      mistyped lot
E    L4: 4                                   4 without a lot             missing lot
F    L5: 2.5, duplicate item master row      no rows                     5 in the ERP only
G    L6: 3 in depot 500                      L6: 1                       outside the reconciled depots
H    L7 DEF: 2 in depot 200                  L7: 2 of quality XXX        unmapped quality code
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from stockalign.queries.catalog import QUERIES
from tests.made_up import START_TIME
from tests.support import to_multiset, get_selected_test_params, write_tables

S, N = "STOCK", None
NIGHTS = [date(2025, 2, day) for day in (1, 2, 4, 5)]


def hours_after_start(hours):
    return START_TIME + timedelta(hours=hours)


def make_wms_unit(sku, lot, qty, quality="STD", site="S1"):
    return "ACT", site, "020", sku, quality, lot, qty


TABLES = {
    "erp_location": [
        ("A", "100", S, "L1", 10),
        ("A", "150", S, "L1", 8),
        ("B1", "400", S, N, 7),
        ("B2", "400", S, "", 5),
        ("C", "100", S, "L2", 9),
        ("D", "100", S, "L3", 6),
        ("E", "100", S, "L4", 4),
        ("F", "100", S, "L5", "2.5"),
        ("G", "500", S, "L6", 3),
        ("H", "200", "DEF", "L7", 2),
    ],
    "erp_alias": [("B1", 3, "WMS", "B"), ("B2", 3, "WMS", "B")],
    "erp_item": [*((item, "A01") for item in "ACDEFFH"), ("B1", "A06"), ("B2", "A06")],
    "erp_po": [("150", "L1"), ("150", " L2"), ("100", "L3")],
    "wms_unit": [
        make_wms_unit("A", "L1", 3),
        make_wms_unit("A", "L1", 2, site="S2"),
        make_wms_unit("B", "N/A", 3),
        make_wms_unit("C", "L2", 9, "RET"),
        make_wms_unit("D", "L33", 6),
        make_wms_unit("E", N, 4),
        make_wms_unit("G", "L6", 1),
        make_wms_unit("H", "L7", 2, "XXX"),
        ("OTH", "S1", "020", "A", "STD", "L1", 1),
    ],
    # The WMS has 5 each of P and Q in every snapshot. The ERP surplus for P is 4, 2, 3, 3; the gap for Q is 0, 1, -1, 0.
    "erp_snapshot": [
        (snapshot_date, item, "A01", "100", S, N, qty, N)
        for item, quantities in (("P", "9788"), ("Q", "5465"))
        for snapshot_date, qty in zip(NIGHTS, quantities)
    ]
    + [(date(2025, 2, 3), "P", "A01", "100", S, N, "many", N)],
    "wms_snapshot": [
        (snapshot_date, sku, "STD", "5", N) for sku in "PQ" for snapshot_date in NIGHTS
    ],
    "wms_movement": [
        *[
            (
                1,
                hours_after_start(1),
                hours_after_start(1),
                *make_wms_unit("A", "L1", -2),
            )
        ]
        * 2,
        (
            2,
            hours_after_start(30),
            hours_after_start(30),
            *make_wms_unit("A", "L1", -1),
        ),
    ],
    # Movement 1 is posted a day later with quantity 3 instead of 2, then the stock in depot 150 is deleted manually.
    "erp_change": [
        (1, hours_after_start(26), "U", "A", "100", S, "L1", 7, 1),
        (2, hours_after_start(27), "D", "A", "150", S, "L1", N, N),
    ],
    "erp_upload": [
        (1, "a.csv", START_TIME, "100,100,A,STOCK,L1,4,2,x,X01"),
        (2, "a.csv", START_TIME, "100,100,A,STOCK,L1,4,2,x,X01"),
        (3, "b.csv", START_TIME, "100,100,A,STOCK,L1,1,2,x,X01"),
        (4, "b.csv", START_TIME, "100,100,C,STOCK,L2,1,2,x,X01"),
    ],
}

# Maps each query to the columns to compare and the full list of expected rows.
EXPECTED = {
    "audit_match_detail": (
        "sku qty_wms item_type stock_100 stock_400",
        [
            ("A", 3, "A01", 10, 0),
            ("A", 2, "A01", 10, 0),
            ("B", 3, "A06", 0, 12),
            ("D", 6, N, N, N),
            ("E", 4, N, N, N),
            ("G", 1, "None", 0, 0),
            ("H", 2, N, N, N),
        ],
    ),
    "audit_depot_nonzero": ("sku lot", [("D", "L33"), ("H", "L7")]),
    "audit_erp_only_keys": (
        "sku stock_100 stock_200",
        [("C", 9, 0), ("D", 6, 0), ("E", 4, 0), ("F", 5, 0), ("H", 0, 2)],
    ),
    "trace_lot": (
        "source depot qty_erp qty_wms gap",
        [("erp", "100", 6, N, N), ("erp_only", N, N, N, N)],
    ),
    "trace_sku": (
        "source sku_erp in_flagged_depot qty_wms gap",
        [
            ("erp", "B1", 1, N, N),
            ("erp", "B2", 1, N, N),
            ("wms", N, N, 3, N),
            ("reconciliation", N, N, 3, -9),
        ],
    ),
    "stored_run_audit": (
        "report row_count sku_count lot_count qty_wms stock_400",
        [
            ("audit_match_detail", 1, 1, 1, 1, 0),
            ("audit_depot_nonzero", 0, 0, 0, 0, 0),
            ("audit_erp_only_keys", 7, 7, 6, 0, 12),
            ("lots_missing_in_wms", 7, 0, 6, 0, 0),
            ("trace_lot", 4, 1, 1, 2, 0),
            ("trace_sku", 4, 1, 1, 2, 0),
        ],
    ),
    "ordered_wms_extract": ("line_no sku", list(enumerate("ABCDEGHA", start=1))),
    "post_regulation_balance": (
        "sku withdraw_total stock_after gap_after",
        [
            ("A", 13, 5, 0),
            ("B", 9, 3, 0),
            *((sku, 0, 0, qty) for sku, qty in zip("CDEGH", [9, 6, 4, 1, 2])),
        ],
    ),
    "legacy_update_comparison": (
        "sku depot legacy_demand legacy_units documented_units",
        [("A", "100", 0, 0, 10), ("A", "150", 0, 0, 3), ("B", "400", 0, 0, 9)],
    ),
    "depot_priority_comparison": (
        "scenario depot key_count line_count units",
        [
            *[("100_FIRST", "100", 1, 1, 10), ("100_FIRST", "150", 1, 1, 3)],
            *[("150_FIRST", "100", 1, 1, 5), ("150_FIRST", "150", 1, 1, 8)],
            *(
                (scenario, *rest)
                for scenario in ("100_FIRST", "150_FIRST")
                for rest in [("200", 0, 0, 0), ("400", 1, 2, 9)]
            ),
        ],
    ),
    "configured_alignment_run": (
        "depot category erp_lines erp_qty residual_lines residual_qty withdraw_qty records units",
        [
            ("100", S, 5, 34, 4, 24, 5, 1, 5),
            ("150", S, 1, 8, 0, 0, 8, 1, 8),
            ("200", "DEF", 1, 2, 1, 2, 0, 0, 0),
            ("400", S, 2, 12, 0, 0, 9, 2, 9),
            ("500", "UNMAPPED_ERP", 1, 3, 1, 3, 0, 0, 0),
        ],
    ),
    "residual_write_off": (
        "sku depot units outcome",
        [
            ("C", "100", 9, "REGRADED"),
            ("D", "100", 6, "TYPO"),
            ("E", "100", 4, "LOTLESS"),
            ("F", "100", 5, "WRITE_OFF"),
            ("H", "200", 2, "REGRADED"),
        ],
    ),
    "gap_rollup": (
        "category lot_mode key_count sku_count surplus shortage",
        [
            *[
                (N, N, 12, 8, 48, 22),
                (N, "with_lot", 10, 7, 39, 18),
                (N, "no_lot", 2, 2, 9, 4),
            ],
            *[
                (S, N, 9, 7, 46, 11),
                (S, "with_lot", 7, 6, 37, 7),
                (S, "no_lot", 2, 2, 9, 4),
            ],
            *(
                (category, lot_mode, 1, 1, *gaps)
                for category, *gaps in [
                    ("NDISP", 0, 9),
                    ("DEF", 2, 0),
                    ("UNMAPPED", 0, 2),
                ]
                for lot_mode in (N, "with_lot")
            ),
        ],
    ),
    "top_gap_skus": (
        "category gap_rank sku gross_gap worst_lot",
        [
            *[(S, 1, "A", 13, "L1"), (S, 2, "D", 12, "L3"), (S, 3, "B", 9, N)],
            *[
                ("NDISP", 1, "C", 9, "L2"),
                ("DEF", 1, "H", 2, "L7"),
                ("UNMAPPED", 1, "H", 2, "L7"),
            ],
        ],
    ),
    # The total gap is 70. Class A ends at the key where the running total exceeds 56, class B where it exceeds 66.5.
    "gap_pareto_classes": (
        "gap_rank sku cumulative_share gap_class",
        list(
            zip(
                range(1, 13),
                "ABCCDDFEEHHG",
                [
                    cumulative_gap / 70
                    for cumulative_gap in (
                        13,
                        22,
                        31,
                        40,
                        46,
                        52,
                        57,
                        61,
                        65,
                        67,
                        69,
                        70,
                    )
                ],
                "AAAAAAABBBCC",
            )
        ),
    ),
    "gap_cause_split": (
        "sku net_gap category_error lot_error",
        [
            *[("A", -13, 0, 0), ("B", -9, 0, 0), ("C", 0, 18, 0), ("D", 0, 0, 12)],
            *[("E", 0, 0, 8), ("F", -5, 0, 0), ("G", 1, 0, 0), ("H", 0, 4, 0)],
        ],
    ),
    "unmatched_key_diagnosis": (
        "sku cause",
        [
            *((sku, "OTHER_CATEGORY") for sku in "CCHH"),
            *((sku, "OTHER_LOT") for sku in "DDEE"),
            *[("F", "UNKNOWN_SKU"), ("G", "OTHER_DEPOT")],
        ],
    ),
    "lotless_fallback_comparison": (
        "sku merged_lots qty_wms qty_erp gap explained",
        [("E", 1, 4, 4, 0, 8)],
    ),
    "quality_mapping_suggestions": (
        "quality category votes confidence suggested",
        [("XXX", "DEF", 1, 1, True)],
    ),
    "family_reconciliation": (
        "family category code_count gap",
        [
            *[
                ("A", S, 1, -13),
                ("B", S, 3, -9),
                ("C", S, 1, -9),
                ("C", "NDISP", 1, 9),
                ("D", S, 1, 0),
            ],
            *[
                ("E", S, 1, 0),
                ("F", S, 1, -2.5),
                ("G", S, 1, 1),
                ("H", "DEF", 1, -2),
                ("H", "UNMAPPED", 1, 2),
            ],
        ],
    ),
    "double_withdrawals": (
        "item depot withdrawn manual_units manual_files",
        [("A", "100", 10, 5, 2)],
    ),
    "in_flight_quantities": (
        "business_day movement_count net_qty",
        [(date(2025, 3, 3), 1, -2), (date(2025, 3, 4), 1, -1)],
    ),
    "gap_roll_forward": (
        "sku opening_gap unposted misposted manual closing_gap",
        [("A", -13, -1, 1, 8, -5)],
    ),
    "nightly_extract_checks": (
        "source row_count unreadable_rows qty_total previous_rows status",
        [
            *[
                ("erp", 2, 0, 14, N, "OK"),
                ("erp", 2, 0, 11, 2, "OK"),
                ("erp", 1, 1, 0, 2, "SHRUNK"),
            ],
            *[("erp", 2, 0, 14, 1, "OK"), ("erp", 2, 0, 13, 2, "OK")],
            *[
                ("wms", 2, 0, 10, N, "OK"),
                ("wms", 0, 0, 0, 2, "MISSING"),
                *[("wms", 2, 0, 10, 2, "OK")] * 3,
            ],
        ],
    ),
    "nightly_gap_changes": (
        "snapshot_date opened closed changed unchanged gross_gap",
        [
            (NIGHTS[1], 1, 0, 1, 0, 3),
            (NIGHTS[2], 0, 0, 2, 0, 4),
            (NIGHTS[3], 0, 1, 0, 1, 3),
        ],
    ),
    "gap_episodes": (
        "sku first_date night_count peak_gap is_open",
        [
            ("P", NIGHTS[0], 4, -4, True),
            ("Q", NIGHTS[1], 1, 1, False),
            ("Q", NIGHTS[2], 1, -1, False),
        ],
    ),
    "confirmed_surplus": (
        "snapshot_date sku surplus confirmed",
        [(NIGHTS[2], "P", 3, 2), (NIGHTS[3], "P", 3, 2)],
    ),
    "nightly_alignment_run": (
        "snapshot_date WHLO ITNO BANO STQI",
        [(day, "100", "P", "", 2) for day in NIGHTS[2:]],
    ),
    "stock_row_quarantine": ("source code reason", [("erp", "G", "UNKNOWN_ITEM")]),
    "extract_fanout_audit": (
        "item master_rows copies booked_qty phantom_qty",
        [("F", 2, 2, 2.5, 2.5)],
    ),
    "repeated_comparison_audit": (
        "sku row_count reported_gap true_gap false_surplus",
        [("A", 2, -31, -13, False)],
    ),
    "unmapped_codes": (
        "source depot code qty",
        [("erp", "500", S, 3), ("wms", N, "XXX", 2)],
    ),
    "erp_stock_coverage": (
        "depot outcome line_count qty_erp",
        [
            *[
                ("100", "RECONCILED", 1, 10),
                ("150", "RECONCILED", 1, 8),
                ("400", "RECONCILED", 2, 12),
            ],
            *[
                ("100", "RESIDUAL", 4, 24),
                ("200", "RESIDUAL", 1, 2),
                ("500", "UNREPORTED", 1, 3),
            ],
        ],
    ),
    "purchase_order_stock": (
        "po flaggable qty_150 qty_elsewhere qty_wms gap",
        [("L1", True, 8, 10, 5, -13), ("L2", False, 0, 9, 9, 0)],
    ),
}
PARAMETERS = {
    "trace_lot": {"lot": "L3"},
    "trace_sku": {"sku": "B"},
    "top_gap_skus": {"count": 3},
}


@pytest.fixture(scope="module")
def results(request, spark, pool, tmp_path_factory):
    source_dir = write_tables(tmp_path_factory.mktemp("business"), **TABLES)

    def run_query(query):
        return QUERIES[query](spark, source_dir, **PARAMETERS.get(query, {})).toArrow()

    return {
        case["query"]: pool.submit(run_query, case["query"])
        for case in get_selected_test_params(request)
    }


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(results, query):
    columns, expected_rows = EXPECTED[query]
    assert to_multiset(results[query].result().select(columns.split())) == to_multiset(
        expected_rows
    )
