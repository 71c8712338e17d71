"""Tests that the models outperform simple baselines on held-out data without target leakage."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from stockalign import ParquetSources, Stock
from stockalign.models import gap_persistence
from stockalign.models.item_type import predict_item_types
from stockalign.models.linkage import link_residuals
from stockalign.operators.compare import COMPARISON_SCHEMA
from stockalign.plans.archive import Archive
from stockalign.queries import models
from stockalign.schemas import DATE, columns
from stockalign.settings import DEFAULT_SETTINGS
from tests.support import (
    to_multiset,
    run_reference_query,
    executions,
    create_df,
    count_shuffled_rows,
)

STOCK_KEY = ["sku", "lot", "category"]


def gaps_with_outcome(data_dir):
    """Return each snapshot's gaps, labelled by whether they persist in the next snapshot.

    The ``night`` column counts back from the latest snapshot, which is 0.
    """
    comparisons_pdf = (
        run_reference_query("reconciliation_backfill", data_dir).to_pandas().fillna("")
    )
    comparisons_pdf["night"] = (
        comparisons_pdf.snapshot_date.rank(method="dense", ascending=False) - 1
    )
    gaps_pdf = comparisons_pdf[comparisons_pdf.gap != 0].set_index(
        ["night", *STOCK_KEY]
    )
    return gaps_pdf.assign(
        persisted=[
            (night - 1, *key) in gaps_pdf.index for night, *key in gaps_pdf.index
        ]
    ).reset_index()


def test_gap_persistence_outperforms_per_status_baseline_on_holdout(spark, medium_dir):
    gaps_pdf = gaps_with_outcome(medium_dir)
    holdout_pdf = gaps_pdf[gaps_pdf.night == 1]
    baseline_rates = gaps_pdf[gaps_pdf.night > 1].groupby("status").persisted.mean()
    scored_pdf = models.gap_persistence_model(spark, medium_dir).toPandas().fillna("")
    assert to_multiset(
        scored_pdf[[*STOCK_KEY, "gap", "persisted"]].values
    ) == to_multiset(holdout_pdf[[*STOCK_KEY, "gap", "persisted"]].values)
    baseline_error = (
        (holdout_pdf.status.map(baseline_rates) - holdout_pdf.persisted) ** 2
    ).mean()
    assert (
        (scored_pdf.probability - scored_pdf.persisted) ** 2
    ).mean() < baseline_error


def test_latest_snapshot_does_not_leak_into_backtest_predictions(
    spark, odd_dir, tmp_path
):
    archive = Archive(ParquetSources(spark, odd_dir))
    comparisons_df = archive.compare()
    earlier_comparisons_df = comparisons_df.where(
        col("snapshot_date") < archive.nights[-1]
    )
    with_latest_df, without_latest_df = (
        gap_persistence.backtest(df, archive.nights, str(tmp_path / name)).select(
            *STOCK_KEY, F.round("probability", 6)
        )
        for name, df in (
            ("actual", comparisons_df),
            ("settled", earlier_comparisons_df),
        )
    )
    assert (
        to_multiset(with_latest_df) == to_multiset(without_latest_df) != to_multiset([])
    )


def test_backtest_is_empty_with_only_two_snapshots(spark, odd_dir, tmp_path):
    archive = Archive(ParquetSources(spark, odd_dir))
    snapshot_dates = archive.nights[:2]
    assert gap_persistence.backtest(
        archive.compare(snapshot_dates), snapshot_dates, str(tmp_path / "model")
    ).isEmpty()


def test_forecast_covers_all_gaps_in_latest_snapshot(spark, odd_dir):
    gaps_pdf = gaps_with_outcome(odd_dir)
    forecast_pdf = models.gap_persistence_forecast(spark, odd_dir).toPandas().fillna("")
    assert to_multiset(forecast_pdf[[*STOCK_KEY, "gap"]].values) == to_multiset(
        gaps_pdf[gaps_pdf.night == 0][[*STOCK_KEY, "gap"]].values
    )
    assert forecast_pdf.probability.between(0, 1).all()


def test_forecast_distinguishes_persistent_from_transient_gaps(spark, tmp_path):
    snapshot_dates = [date(2025, 2, day) for day in range(1, 7)]
    rows = [
        (snapshot_date, sku, f"L{lot}", "STOCK", 1, 2, -1, "SURPLUS")
        for snapshot_date in snapshot_dates
        for sku in ("lasting", f"only on {snapshot_date}")
        for lot in range(20)
    ]
    comparisons_df = create_df(
        spark, StructType([*columns(snapshot_date=DATE), *COMPARISON_SCHEMA]), rows
    )
    forecast_df = gap_persistence.forecast(
        comparisons_df, snapshot_dates, str(tmp_path / "model")
    )
    probability_by_sku = dict(forecast_df.groupBy("sku").avg("probability").collect())
    assert (
        probability_by_sku["only on 2025-02-06"]
        < 0.2
        < 0.8
        < probability_by_sku["lasting"]
    )


def test_item_type_label_does_not_leak_into_own_prediction(spark, odd_dir):
    erp_lines_df = Stock(ParquetSources(spark, odd_dir)).erp_lines
    is_target_item = col("sku_erp") == "I1"
    predictions = set()
    for item_type in ("A06", "Z90"):
        relabelled_df = erp_lines_df.withColumn(
            "item_type", when(is_target_item, item_type).otherwise("None")
        )
        predictions.add(
            predict_item_types(relabelled_df, DEFAULT_SETTINGS.regulated_depots)
            .where(is_target_item)
            .first()
            .predicted_type
        )
    assert predictions == {"A01"}


def test_linkage_recovers_known_matches_among_unrelated_keys(spark, caplog):
    # Synthetic data: half of the ERP records also appear in the WMS, with up to all four fields perturbed.
    rng = random.Random(0)

    def generate_record():
        sku = "W00000000" if rng.random() < 0.3 else f"W{rng.randrange(10**8):08}"
        return (
            sku,
            f"Lé{rng.randrange(10**7):07}",
            rng.choice(["STOCK", "STOCK", "NDISP"]),
            rng.randrange(10, 200),
        )

    def add_typo(code):
        position = rng.randrange(2, len(code))
        return (
            code[:position]
            + rng.choice(["", "X", code[position] * 2])
            + code[position + 1 :]
        )

    def perturb_record(sku, lot, category, qty, chance):
        perturbed = (
            add_typo(sku),
            add_typo(lot) if chance == 1 or rng.random() < 0.8 else None,
            "UNMAPPED",
            qty - 1,
        )
        return tuple(
            new if rng.random() < chance else old
            for old, new in zip((sku, lot, category, qty), perturbed)
        )

    erp_records = [generate_record() for _ in range(1200)]
    wms_matches = [
        perturb_record(*record, chance=1 if i < 20 else 0.3)
        for i, record in enumerate(erp_records[:600])
    ]
    known_pairs = {
        match[:3]: (*record, *match)
        for record, match in zip(erp_records, wms_matches)
        if match[:3] != record[:3]
    }
    wms_records = [pair[4:] for pair in known_pairs.values()] + [
        generate_record() for _ in range(600)
    ]
    # When sorted by quantity, another pair falls between an ERP record and its null-lot match.
    null_lot_pair = ("APART", "LOST", "STOCK", 5000, "APART", None, "STOCK", 4000)
    intervening_pair = (
        "APART",
        "TYPO1",
        "STOCK",
        4500,
        "APART",
        "TYPO2",
        "STOCK",
        4750,
    )
    # The first pair's WMS record is the best candidate for both of these ERP records.
    best_pair = ("RIVAL", "AAAA1", "STOCK", 777, "RIVAL", "AAAA2", "STOCK", 777)
    fallback_pair = ("RIVAL", "AAAA3", "STOCK", 770, "RIVAL", None, "STOCK", 700)
    edge_cases = {null_lot_pair, intervening_pair, best_pair, fallback_pair}
    erp_records, wms_records = erp_records + [
        pair[:4] for pair in edge_cases
    ], wms_records + [pair[4:] for pair in edge_cases]
    rows = [
        (*record[:3], 0, record[3], -record[3], "ERP_ONLY") for record in erp_records
    ]
    rows += [
        (*record[:3], record[3], 0, record[3], "WMS_ONLY") for record in wms_records
    ]

    predicted = set(
        to_multiset(
            link_residuals(create_df(spark, COMPARISON_SCHEMA, rows)).drop(
                "probability"
            )
        )
    )
    expected = set(known_pairs.values())
    assert edge_cases <= predicted and "not settled" not in caplog.text
    assert len(predicted & expected) >= 0.97 * len(predicted - edge_cases)
    assert len(predicted & expected) >= 0.9 * len(expected)
    assert any(
        all(old != new for old, new in zip(pair[:4], pair[4:]))
        for pair in predicted & expected
    )


def test_linkage_training_iteration_shuffles_at_most_one_row_per_erp_key(spark):
    erp_records = [("S", f"L{i}", "STOCK", 0, 5, -5, "ERP_ONLY") for i in range(10)]
    wms_records = [
        ("S", f"L{letter}", "STOCK", 5, 0, 5, "WMS_ONLY") for letter in "ABCDEFGHIJ"
    ]
    with executions(spark) as sql_executions:
        link_residuals(
            create_df(spark, COMPARISON_SCHEMA, erp_records + wms_records),
            tolerance=-1,
            max_iterations=2,
        )
    training_executions = [
        execution
        for execution in sql_executions
        if "sum(CASE WHEN (sku_level" in execution.physicalPlanDescription()
    ]
    assert len(training_executions) == 2
    assert (
        0
        < count_shuffled_rows(spark, training_executions, by="_id#")
        <= 2 * len(erp_records)
    )
