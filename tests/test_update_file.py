"""Tests for the update file: exact CSV output, batching, and applying it to a copy of the stock."""

from __future__ import annotations

import csv

import pytest

from stockalign import ParquetSources, Stock
from stockalign.operators.preflight import find_stale_withdrawals
from stockalign.plans.updates import ResidualWriteOff, StockLedger, UpdateBatches
from stockalign.schemas import SOURCE_SCHEMAS, UPDATE_RECORDS_SCHEMA
from stockalign.sources.update_file import read_update_file, write_update_file
from tests.made_up import START_TIME
from tests.support import to_multiset, configured, create_df, write_tables

HEADER = "CONO,WHLO,ITNO,WHSL,BANO,STQI,STAG,BREM,RSCD\n"


def make_update_record(item="A", lot="", units=1, depot="100"):
    return 100, depot, item, "STOCK", lot, units, 2, "ECART", "X01"


def read_csv_rows(path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_file_has_header_and_minimal_quoting(spark, tmp_path):
    path = tmp_path / "update.csv"
    write_update_file(
        create_df(
            spark,
            UPDATE_RECORDS_SCHEMA,
            [make_update_record("007"), make_update_record("É\\", 'a,"b"')],
        ),
        str(path),
    )
    assert path.read_bytes().decode() == (
        HEADER
        + "100,100,007,STOCK,,1,2,ECART,X01\n"
        + '100,100,É\\,STOCK,"a,""b""",1,2,ECART,X01\n'
    )


@pytest.mark.parametrize(
    "lots",
    [
        ['"', '\\"', "a\\", " b ", "#", "\x00", "\U0001f600", "e\rf", "g\uffffh"],
        ["a\nb", "plain", "c\r\nd", 'e"\n\n"f"\n', "\n" + HEADER],
    ],
)
def test_special_characters_round_trip(spark, tmp_path, lots):
    path = tmp_path / "update.csv"
    records = [make_update_record("", lot) for lot in lots] * 2
    write_update_file(
        create_df(spark, UPDATE_RECORDS_SCHEMA, records).repartition(5), str(path)
    )
    assert to_multiset(read_csv_rows(path)[1:]) == to_multiset(
        map(str, fields) for fields in records
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        assert to_multiset(read_update_file(spark, str(path))) == to_multiset(records)


def test_empty_write_overwrites_existing_file_and_leaves_no_temp_files(spark, tmp_path):
    path = tmp_path / "update.csv"
    for records in ([make_update_record()], []):
        write_update_file(create_df(spark, UPDATE_RECORDS_SCHEMA, records), str(path))
    assert path.read_text() == HEADER
    assert list(tmp_path.iterdir()) == [path]


def test_malformed_record_raises_instead_of_returning_nulls(spark, tmp_path):
    path = tmp_path / "update.csv"
    path.write_text(HEADER + "100,100,A,STOCK,,many,2,ECART,X01\n")
    with pytest.raises(Exception, match="damaged record .*many"):
        read_update_file(spark, str(path)).collect()


@pytest.mark.parametrize("closing", ["", '"'])
def test_unclosed_quote_raises_without_buffering_remaining_lines(
    spark, tmp_path, closing
):
    path = tmp_path / "update.csv"
    valid_line = "100,100,A,STOCK,,1,2,ECART,X01\n"
    path.write_text(HEADER + valid_line + '"' + valid_line * 20_000 + closing)
    with pytest.raises(ValueError, match="quote on line 3 is not closed"):
        read_update_file(spark, str(path))


def test_write_off_separates_review_lines_and_overwrites_previous_output(
    spark, tmp_path
):
    job = ResidualWriteOff(spark, str(tmp_path))
    for missing_item, regraded_item in ("AB", "CD"):
        source_dir = write_tables(
            tmp_path / missing_item,
            erp_location=[
                (item, "100", "STOCK", None, "1.5")
                for item in (missing_item, regraded_item)
            ],
            erp_item=[(missing_item, "A01"), (regraded_item, "A01")],
            wms_unit=[("ACT", "S1", "020", regraded_item, "BLO", None, 1)],
        )
        job.run(Stock(ParquetSources(spark, source_dir)))
    assert to_multiset(read_update_file(spark, job.file)) == to_multiset(
        [make_update_record("C")]
    )
    assert to_multiset(
        job.review.read().select("sku", "take", "outcome")
    ) == to_multiset([("D", 1.5, "REGRADED")])


def test_batches_contain_each_record_once_in_order_and_overwrite_previous_output(
    spark, tmp_path
):
    batches = UpdateBatches(spark, str(tmp_path))
    batches.write(
        create_df(
            spark,
            UPDATE_RECORDS_SCHEMA,
            [make_update_record(depot="400")] + [make_update_record()] * 9,
        ),
        batch_size=2,
    )
    records = [
        make_update_record("B"),
        make_update_record("A", units=10),
        make_update_record("A", units=9),
        make_update_record("B"),
        make_update_record("C", depot="150"),
    ]
    batches.write(create_df(spark, UPDATE_RECORDS_SCHEMA, records), batch_size=3)

    files = [
        (*path.parts[-3:-1], [row[2] + row[5] for row in read_csv_rows(path)])
        for path in tmp_path.rglob("*.csv")
    ]
    assert sorted(files) == [
        ("depot=100", "batch_no=1", ["ITNOSTQI", "A9", "A10", "B1"]),
        ("depot=100", "batch_no=2", ["ITNOSTQI", "B1"]),
        ("depot=150", "batch_no=1", ["ITNOSTQI", "C1"]),
    ]
    assert to_multiset(batches.manifest.read()) == to_multiset(
        [
            ("100", 1, 3, 20, "A", "B"),
            ("100", 2, 1, 1, "B", "B"),
            ("150", 1, 1, 1, "C", "C"),
        ]
    )


def test_stock_ledger_applies_each_file_exactly_once(spark, tmp_path):
    ledger = StockLedger(spark, str(tmp_path))
    path = str(tmp_path / "update.csv")
    locations = [(" A", "100", "STOCK", "N/A", 2), ("A", "100", "STOCK", None, 3)]
    ledger.create(create_df(spark, SOURCE_SCHEMAS["erp_location"], locations))

    def write_and_apply(records):
        write_update_file(create_df(spark, UPDATE_RECORDS_SCHEMA, records), path)
        return ledger.apply(path)

    assert write_and_apply(
        [make_update_record(), make_update_record(), make_update_record(units=2)]
    )
    assert not write_and_apply(
        [make_update_record(units=2), make_update_record(), make_update_record()]
    )
    assert to_multiset(ledger.read()) == to_multiset(
        [("A", "100", "STOCK", None, 5, 4, 1, False)]
    )
    assert write_and_apply([make_update_record(units=2), make_update_record("unknown")])
    assert to_multiset(
        ledger.read().select("item", "qty_after", "overdrawn")
    ) == to_multiset([("A", -1, True), ("unknown", -1, True)])


def test_positions_changed_since_extract_are_reported(spark):
    new_balances = {"gone": None, "short": 2, "enough": 3, "same": 5}
    items = [*new_balances, "untouched"]
    records_df = create_df(
        spark,
        UPDATE_RECORDS_SCHEMA,
        [make_update_record(item, units=3) for item in items],
    )
    locations_df = create_df(
        spark,
        SOURCE_SCHEMAS["erp_location"],
        [(item, "100", "STOCK", "N/A", 5) for item in items],
    )
    changes = [
        (
            change_id,
            START_TIME,
            "D" if qty is None else "U",
            item,
            "100",
            "STOCK",
            "N/A",
            qty,
            None,
        )
        for change_id, (item, qty) in enumerate(new_balances.items())
    ]
    stale_df = find_stale_withdrawals(
        records_df,
        locations_df,
        create_df(spark, SOURCE_SCHEMAS["erp_change"], changes),
    )
    assert to_multiset(stale_df.select("item", "status")) == to_multiset(
        [("gone", "GONE"), ("short", "OVERDRAWN"), ("enough", "CHANGED")]
    )
