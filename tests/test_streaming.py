"""Tests that streaming jobs match the batch result despite out-of-order data, duplicates, restarts and a failure."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from stockalign import ParquetSources
from stockalign.cli import STREAM_JOBS
from stockalign.streaming.movements import ActivitySessions
from stockalign.streaming.negative_stock import NegativeStockAlerts
from stockalign.streaming.nightly_residuals import NightlyResiduals
from tests.made_up import START_TIME, generate_edge_case_tables
from tests.support import (
    to_multiset,
    append_source_file,
    failing_commit,
    split_into_batches,
    get_selected_test_params,
    write_tables,
)

FEEDS = ("wms_movement", "erp_change", "erp_snapshot", "wms_snapshot")


def make_movement(movement_id, offset_minutes, qty):
    event_time = START_TIME + timedelta(minutes=offset_minutes)
    return (
        movement_id,
        event_time,
        event_time,
        "ACT",
        "S1",
        "020",
        "W1",
        "STD",
        None,
        qty,
    )


def run_with_a_failure(spark, name, folder):
    """Run a new job instance after each of three input batches, failing the second run before its final write."""
    tables = generate_edge_case_tables(seed=1)
    batches_by_feed = {feed: split_into_batches(tables.pop(feed), 3) for feed in FEEDS}
    sources = ParquetSources(spark, write_tables(folder / "sources", **tables))

    def append_batch_and_create_job(batch_index):
        for feed in FEEDS:
            append_source_file(sources.folder, feed, batches_by_feed[feed][batch_index])
        return STREAM_JOBS[name](sources, str(folder))

    append_batch_and_create_job(0).catch_up()
    job = append_batch_and_create_job(1)
    with failing_commit(job.result):
        job.catch_up()
    return sources.folder, append_batch_and_create_job(2).catch_up()


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, pool, tmp_path_factory):
    job_names = [case["name"] for case in get_selected_test_params(request)]
    return {
        name: pool.submit(
            run_with_a_failure, spark, name, tmp_path_factory.mktemp(name)
        )
        for name in job_names
    }


@pytest.fixture
def caught_up(spark, tmp_path):
    """Return a function that appends rows to a feed and runs a job on them. All sources start empty."""
    source_dir = write_tables(tmp_path / "sources")

    def append_and_process(job_class, feed, *rows):
        append_source_file(source_dir, feed, rows)
        return job_class(
            ParquetSources(spark, source_dir), str(tmp_path / "job")
        ).catch_up()

    return append_and_process


def test_late_movement_merges_two_sessions(caught_up):
    assert (
        caught_up(
            ActivitySessions,
            "wms_movement",
            make_movement(1, 0, 1),
            make_movement(2, 60, 2),
        ).count()
        == 2
    )
    sessions_df = caught_up(ActivitySessions, "wms_movement", make_movement(3, 30, 4))
    assert to_multiset(sessions_df) == to_multiset(
        [("S1", "W1", START_TIME, START_TIME + timedelta(hours=1), 3, 7)]
    )


def test_late_receipt_retracts_negative_stock_alert(caught_up):
    assert (
        caught_up(NegativeStockAlerts, "wms_movement", make_movement(1, 10, -5)).count()
        == 1
    )
    assert caught_up(
        NegativeStockAlerts, "wms_movement", make_movement(2, 5, 5)
    ).isEmpty()


def test_nightly_residuals_appear_after_first_wms_row_and_clear_when_matched(caught_up):
    snapshot_date = date(2025, 2, 1)
    assert caught_up(
        NightlyResiduals,
        "erp_snapshot",
        (snapshot_date, "A", "A01", "100", "STOCK", None, "1", None),
    ).isEmpty()
    assert (
        caught_up(
            NightlyResiduals, "wms_snapshot", (snapshot_date, "B", "STD", "1", None)
        ).count()
        == 1
    )
    assert caught_up(
        NightlyResiduals, "wms_snapshot", (snapshot_date, "A", "STD", "0", "")
    ).isEmpty()
