"""Tests that change feed merges give the same result regardless of batching, ordering or replays."""

from __future__ import annotations

import pytest

from stockalign import ParquetSources
from stockalign.operators.feeds import split_by_time
from stockalign.plans.incremental import IncrementalReconciliation
from stockalign.plans.mirrors import ErpMirror, WmsMirror
from stockalign.schemas import SOURCE_SCHEMAS
from tests.made_up import START_TIME, generate_edge_case_tables
from tests.support import (
    to_multiset,
    configured,
    run_reference_query,
    executions,
    failing_commit,
    files_per_scan,
    create_df,
    split_into_batches,
    count_shuffled_rows,
)


def create_feed_batches(spark, table, num_batches):
    return [
        create_df(spark, SOURCE_SCHEMAS[table], rows)
        for rows in split_into_batches(generate_edge_case_tables()[table], num_batches)
    ]


def test_split_by_time_preserves_all_rows(spark):
    (backlog_df,) = create_feed_batches(spark, "erp_change", 1)
    batches = [
        to_multiset(batch_df) for batch_df in split_by_time(backlog_df, "changed_at", 3)
    ]
    assert all(batches)
    assert batches[0] + batches[1] + batches[2] == to_multiset(backlog_df)


def test_erp_mirror_ignores_stale_and_replayed_changes(spark, odd_dir, tmp_path):
    mirror = ErpMirror(spark, str(tmp_path))
    mirror.create(ParquetSources(spark, odd_dir).read("erp_location"))
    first_df, second_df, third_df = create_feed_batches(spark, "erp_change", 3)
    for changes_df in (first_df, second_df, third_df, first_df):
        mirror.merge(changes_df)
    assert mirror.changed_in(4).isEmpty()
    assert to_multiset(mirror.positions()) == to_multiset(
        run_reference_query("erp_change_merge", odd_dir)
    )


def test_wms_mirror_applies_movements_exactly_once_after_failure_and_replay(
    spark, odd_dir, tmp_path
):
    mirror = WmsMirror(spark, str(tmp_path))
    mirror.create(ParquetSources(spark, odd_dir).read("wms_unit"))
    first_df, second_df, third_df = create_feed_batches(spark, "wms_movement", 3)
    mirror.merge(first_df)
    with failing_commit(mirror.table):
        mirror.merge(second_df)
    mirror.merge(third_df)
    mirror.merge(first_df)
    assert to_multiset(mirror.balances()) == to_multiset(
        run_reference_query("wms_movement_merge", odd_dir)
    )


def test_initial_load_shuffles_only_for_aggregation(spark, small_dir, tmp_path):
    read_table = ParquetSources(spark, small_dir).read
    with executions(spark) as sql_executions:
        ErpMirror(spark, str(tmp_path)).create(read_table("erp_location"))
        WmsMirror(spark, str(tmp_path)).create(read_table("wms_unit"))
    assert (
        count_shuffled_rows(spark, sql_executions)
        == count_shuffled_rows(spark, sql_executions, by="lot")
        > 0
    )


def test_batch_rewrites_only_affected_skus(spark, odd_dir, tmp_path):
    job = IncrementalReconciliation(ParquetSources(spark, odd_dir), str(tmp_path))
    job.create()
    movement = (1, START_TIME, START_TIME, "ACT", "S1", "020", " W1 ", "STD", "L1", 5)
    job.refresh(
        1,
        create_df(spark, SOURCE_SCHEMAS["erp_change"], []),
        create_df(spark, SOURCE_SCHEMAS["wms_movement"], [movement]),
    )
    assert set(to_multiset(job.table.read_batch(1).select("sku"))) == {("W1",)}


def test_single_sku_batch_prunes_most_files_from_scans(spark, small_dir, tmp_path):
    job = IncrementalReconciliation(ParquetSources(spark, small_dir), str(tmp_path))
    job.create()
    change = (1, START_TIME, "I", "NEW", "100", "STOCK", "L1", 7, None)
    movement = (1, START_TIME, START_TIME, "ACT", "S1", "020", "NEW", "STD", "L1", 5)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}), executions(
        spark
    ) as sql_executions:
        job.refresh(
            1,
            create_df(spark, SOURCE_SCHEMAS["erp_change"], [change]),
            create_df(spark, SOURCE_SCHEMAS["wms_movement"], [movement]),
        )
    scans = [
        scan
        for execution in sql_executions
        for scan in files_per_scan(spark, execution)
    ]
    for table in ("erp_positions", "wms_balances", "item_lookup", "alias_lookup"):
        max_files_read = max(
            num_files
            for description, num_files in scans
            if f"{table}/batch=0" in description
        )
        assert (
            0 < max_files_read <= len(list(tmp_path.glob(f"{table}/**/*.parquet"))) / 8
        )
    assert to_multiset(job.read().filter("sku = 'NEW'").select("gap")) == to_multiset(
        [(-2,)]
    )
