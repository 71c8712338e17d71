"""Tests for manually created update files. All lines are synthetic, and many are deliberately invalid."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from stockalign.operators.uploads import post_uploads
from stockalign.plans.updates import UploadIntake
from stockalign.schemas import SOURCE_SCHEMAS
from tests.made_up import START_TIME
from tests.support import to_multiset, executions, create_df

EXPECTED_STATUS_BY_LINE = {
    None: "BLANK",
    "\t\u00a0": "BLANK",
    "CONO,WHLO,ITNO,WHSL,BANO,STQI,STAG,BREM,RSCD": "HEADER",
    "CONO,WHLO": "MALFORMED",
    "100,100,A,STOCK,L,1,2,x,X01,": "MALFORMED",
    '100,100,A,STOCK,L,1,2, "x",X01': "MALFORMED",
    '100,100,A,STOCK,L,1,2,"x"y,X01': "MALFORMED",
    '100,100,A,STOCK,L,1,2,"x\\"y",X01': "MALFORMED",
    "101,100,,STOCK,L,x,2,x,X01": "BAD_CONSTANT",
    '100,100," ",STOCK,L,x,2,x,X01': "MISSING_CODE",
    "100,100,A,STOCK,L,+1,2,x,X01": "BAD_QUANTITY",
    "100,100,A,STOCK,L,\u0663,2,x,X01": "BAD_QUANTITY",
    '"100",100," A""1, ",STOCK, N/A ,007,2,,': "VALID",
    '100,100,B\\,STOCK,"x\ny",0,2,"' + 'ab""' * 50_000 + '",X01': "VALID",
}


def test_intake_parses_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    uploads_df = create_df(
        spark,
        SOURCE_SCHEMAS["erp_upload"],
        [
            (line_id, "f.csv", START_TIME, line)
            for line_id, line in enumerate(EXPECTED_STATUS_BY_LINE)
        ],
    )
    intake = UploadIntake(spark, str(tmp_path))
    assert to_multiset(
        intake.run(uploads_df).select("line_id", "status")
    ) == to_multiset(enumerate(EXPECTED_STATUS_BY_LINE.values()))
    assert to_multiset(
        intake.valid.read().select("item", "lot", "units")
    ) == to_multiset([('A"1,', None, 7), ("B\\", "x\ny", 0)])
    invalid_rows = [
        ("f.csv", line, status)
        for line, status in EXPECTED_STATUS_BY_LINE.items()
        if status not in ("VALID", "BLANK", "HEADER")
    ]
    assert to_multiset(
        intake.quarantine.read().select("file_name", "raw_line", "status")
    ) == to_multiset(invalid_rows)


@pytest.mark.parametrize("seed", [0, 20, 10_000])
def test_posting_matches_sequential_processing_for_any_queue_length(spark, seed):
    rng = random.Random(seed)
    balances = {
        "hot": Decimal("310.5"),
        "low": Decimal(9),
        "rich": Decimal(10**6),
        "none": 0,
        "owed": Decimal(-1),
    }
    stock_df = create_df(
        spark,
        SOURCE_SCHEMAS["erp_location"],
        [(item, "100", "STOCK", None, qty) for item, qty in balances.items()],
    )
    items = ["hot"] * 6 + [*balances, "unknown"]
    quantities = [0, 1, 2, 3, 5, 8, 13, 21, 34, 200, 400]
    upload_times = [START_TIME + timedelta(hours=hour) for hour in range(4)]
    lines = [
        (
            rng.choice(upload_times),
            line_id,
            f"f{rng.randrange(40)}",
            rng.choice(items),
            rng.choice(quantities),
        )
        for line_id in range(400)
    ]

    expected, seen = [], set()
    for _, line_id, file_name, item, units in sorted(lines):
        if item not in balances:
            outcome = "NO_POSITION"
        elif (file_name, item, units) in seen:
            outcome = "REPEATED"
        elif units > balances[item]:
            outcome = "REFUSED"
        else:
            outcome = "POSTED"
            balances[item] -= units
        seen.add((file_name, item, units))
        expected.append((line_id, units, outcome, balances.get(item)))

    valid_df = create_df(
        spark,
        "uploaded_at timestamp, line_id long, file_name string, item string, units long",
        lines,
    )
    valid_df = valid_df.selectExpr(
        "*", "'100' AS depot", "'STOCK' AS loc", "string(NULL) AS lot"
    )
    assert to_multiset(post_uploads(valid_df, stock_df)) == to_multiset(expected)


def test_execution_count_is_bounded_for_alternating_posted_and_refused_lines(spark):
    quantities = [units for balance in range(1000, 800, -1) for units in (1, balance)]
    lines_df = create_df(
        spark, "line_id long, units long", enumerate(quantities)
    ).selectExpr(
        "*",
        "timestamp(0) AS uploaded_at",
        "string(line_id) AS file_name",
        "'' item",
        "'' depot",
        "'' loc",
        "'' lot",
    )
    with executions(spark) as sql_executions:
        posted_df = post_uploads(
            lines_df,
            create_df(spark, SOURCE_SCHEMAS["erp_location"], [("", "", "", "", 1000)]),
        )
    assert to_multiset(posted_df.select("units", "outcome")) == to_multiset(
        (n, "POSTED" if n == 1 else "REFUSED") for n in quantities
    )
    assert len(sql_executions) < 12
