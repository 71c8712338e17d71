"""Tests for the nightly comparison backfill, ERP stock history and nightly update files."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from stockalign import ParquetSources
from stockalign.operators.nightly import get_archive_dates
from stockalign.plans.archive import Archive, Backfill, StockHistory
from stockalign.plans.nightly_updates import NightlyUpdates
from tests.support import to_multiset, run_reference_query


def test_backfill_resumes_missing_partitions_and_reruns_only_requested_dates(
    spark, odd_dir, tmp_path
):
    archive = Archive(ParquetSources(spark, odd_dir))
    backfill = Backfill(archive, str(tmp_path))
    backfill.rerun(archive.nights[:2])
    initial_files = set(backfill.read().inputFiles())
    backfill.rerun(archive.nights[2:3])
    (
        tmp_path / f"nightly_comparison/snapshot_date={archive.nights[2]}/_SUCCESS"
    ).unlink()

    report = backfill.run(nights_per_commit=3)
    assert report.written == archive.nights[2:]
    assert report.skipped == [date(2025, 2, 2), date(2025, 2, 5)]
    all_files = set(backfill.read().inputFiles())
    assert initial_files < all_files
    assert backfill.run().written == []

    backfill.rerun([date(2025, 2, 6)])
    changed_files = all_files ^ set(backfill.read().inputFiles())
    assert changed_files and all(
        "snapshot_date=2025-02-06" in path for path in changed_files
    )
    assert to_multiset(backfill.read()) == to_multiset(
        run_reference_query("reconciliation_backfill", odd_dir)
    )
    with pytest.raises(ValueError, match="2025-02-05"):
        backfill.rerun([date(2025, 2, 5)])


def test_incremental_history_merge_matches_full_rebuild(spark, odd_dir, tmp_path):
    snapshots_df = ParquetSources(spark, odd_dir).read("erp_snapshot")
    dates = get_archive_dates(snapshots_df)
    history = StockHistory(spark, str(tmp_path))
    history.merge(snapshots_df, dates[0])
    history.catch_up(snapshots_df)
    history.merge(snapshots_df, dates[-1])
    assert to_multiset(history.read()) == to_multiset(
        run_reference_query("erp_stock_history", odd_dir)
    )


def test_history_with_late_arriving_snapshot_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    snapshots_df = ParquetSources(spark, odd_dir).read("erp_snapshot")
    late_date = date(2025, 2, 7)
    history = StockHistory(spark, str(tmp_path))
    history.catch_up(snapshots_df.filter(col("snapshot_date") != late_date))
    with pytest.raises(ValueError, match="no longer has 2025-02-10, 2025-02-11"):
        history.catch_up(snapshots_df.filter(col("snapshot_date") == late_date))
    history.catch_up(snapshots_df)
    assert history.merged_dates() == get_archive_dates(snapshots_df)
    assert to_multiset(history.read()) == to_multiset(
        run_reference_query("erp_stock_history", odd_dir)
    )


def test_writes_one_update_file_per_valid_date_and_reruns_only_requested_dates(
    spark, odd_dir, tmp_path
):
    updates = NightlyUpdates(Archive(ParquetSources(spark, odd_dir)), str(tmp_path))
    output_dir = tmp_path / "nightly_updates"
    output_dir.mkdir()
    (output_dir / "2025-02-03.csv").write_text(
        "written before the night was found to be cut short"
    )
    written_dates = updates.run()
    assert updates.skipped == {
        date(2025, 2, 2): "wms MISSING",
        date(2025, 2, 3): "erp SHRUNK, wms SHRUNK",
        date(2025, 2, 5): "erp MISSING",
    }
    mtimes = {path.stem: path.stat().st_mtime_ns for path in output_dir.glob("*.csv")}
    assert (
        sorted(mtimes)
        == list(map(str, written_dates))
        == ["0001-01-01", *(f"2025-02-{day:02}" for day in (6, 7, 10, 11))]
    )
    assert (
        output_dir / "0001-01-01.csv"
    ).read_text() == "CONO,WHLO,ITNO,WHSL,BANO,STQI,STAG,BREM,RSCD\n"

    updates.run([date(2025, 2, 10)])
    assert [
        path.stem
        for path in output_dir.glob("*.csv")
        if path.stat().st_mtime_ns != mtimes[path.stem]
    ] == ["2025-02-10"]
    assert to_multiset(updates.read()) == to_multiset(
        run_reference_query("nightly_alignment_run", odd_dir)
    )
