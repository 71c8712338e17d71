"""Tests for code cleaning and quantity parsing, using Python's behaviour as the reference."""

from __future__ import annotations

import re
import sys
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st

from stockalign.functions.quantities import parse_quantity, row_total, truncate_quantity
from stockalign.functions.text import clean_optional, clean_text, resolve_sku, skeleton
from stockalign.functions.times import period_start, utc_date
from stockalign.operators.standardize import standardize_wms
from tests.support import to_multiset, create_df


def apply_to_texts(spark, column_func, texts):
    return [
        row[0]
        for row in create_df(spark, "text string", zip(texts))
        .select(column_func("text"))
        .collect()
    ]


def test_clean_text_matches_python_strip(spark):
    whitespace = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if character.isspace()
    ]
    non_whitespace = [
        "\x00",
        "\x1b",
        "\x7f",
        "\u180e",
        "\u200b",
        "\ufeff",
        "\U0001f600",
        "à",
        "~",
        "!",
    ]
    texts = [
        template.format(character)
        for character in whitespace + non_whitespace
        for template in ("{0}", "{0}a", "a{0}", "{0}a{0}b{0}")
    ]
    assert apply_to_texts(spark, clean_text, texts) == [text.strip() for text in texts]


def test_clean_text_preserves_case_and_leading_zeros_and_stringifies_null(spark):
    assert apply_to_texts(spark, clean_text, ["\t007\n", " aB ", "", None]) == [
        "007",
        "aB",
        "",
        "None",
    ]


def test_only_exact_placeholders_become_null(spark):
    assert (
        apply_to_texts(
            spark, clean_optional, [None, "", " ", "None", "nan", "NaN", " N/A\u00a0"]
        )
        == [None] * 7
    )
    assert apply_to_texts(
        spark, clean_optional, ["n/a", " NULL", "<NA>", "\u200b"]
    ) == ["n/a", "NULL", "<NA>", "\u200b"]


def test_resolve_sku_prefers_alias_unless_placeholder(spark):
    df = create_df(
        spark,
        "alias string, item string",
        [(" W1", "A"), ("N/A ", " B"), (None, None), ("", "N/A")],
    )
    assert to_multiset(df.select(resolve_sku("alias", "item"))) == to_multiset(
        zip(["W1", "B", "None", "N/A"])
    )


def test_skeleton_ignores_case_and_punctuation_and_maps_o_to_zero(spark):
    assert apply_to_texts(spark, skeleton, ["po-1O", "P010", "é ß-", None]) == [
        "P010",
        "P010",
        "",
        None,
    ]


def test_parse_quantity_handles_edge_cases(spark):
    valid_cases = {
        " 5 ": "5",
        "+1e3": "1000",
        "-.5": "-0.5",
        "7.": "7",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "999999999999.9999994": "999999999999.999999",
        "0" * 60 + "1." + "0" * 60: "1",
        "0e99": "0",
        "1e-999999999999": "0",
    }
    invalid_cases = [
        None,
        "",
        ".",
        "1,5",
        "5d",
        "NaN",
        "inf",
        "1e",
        "0x1",
        "\u0663",
        "999999999999.9999995",
        "1e99999",
    ]
    assert apply_to_texts(spark, parse_quantity, valid_cases) == [
        Decimal(value) for value in valid_cases.values()
    ]
    assert apply_to_texts(spark, parse_quantity, invalid_cases) == [None] * len(
        invalid_cases
    )


@given(st.lists(st.text("0159+-.eE ", max_size=7), min_size=300, max_size=300))
def test_parse_quantity_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        if (
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip())
            and abs(Decimal(text)) < 10**12
        ):
            return Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        return None

    assert apply_to_texts(spark, parse_quantity, texts) == [
        parse_with_decimal(text) for text in texts
    ]


def test_standardize_wms_accepts_numeric_codes_and_float_quantities(spark):
    rows = [
        (7, "STD", 0.1, None),
        (8, "STD", float("nan"), None),
        (9, "STD", 1e10, None),
    ]
    extract_df = create_df(
        spark, "sku int, quality string, qty double, lot string", rows
    )
    assert to_multiset(
        standardize_wms(extract_df).select("sku", "qty_wms")
    ) == to_multiset([("7", 0.1), ("8", 0), ("9", 1e10)])


def test_row_total_skips_nulls_and_truncate_quantity_rounds_toward_zero(spark):
    df = create_df(
        spark,
        "a decimal(18,6), b decimal(18,6)",
        [("2.9", None), (None, None), ("-2.9", 1)],
    )
    assert to_multiset(
        df.select(row_total(["a", "b"]), truncate_quantity("a"))
    ) == to_multiset([(2.9, 2), (0, None), (-1.9, -2)])


def test_hours_and_dates_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    df = create_df(spark, "at timestamp", zip(timestamps)).select(
        period_start("at", timedelta(hours=1)), utc_date("at")
    )
    expected_hours = [
        datetime(2025, 3, 3, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert to_multiset(df) == to_multiset(
        zip(expected_hours, [date(2025, 3, 3), date(1969, 12, 31)])
    )
