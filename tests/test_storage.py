"""Tests for source tables, incrementally updated batch tables and the shared scratch directory."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock, patch

import pytest

from stockalign import ParquetSources
from stockalign.operators.extract import filter_on_hand
from stockalign.plans.screening import StockQuarantine
from stockalign.schemas import LONG, columns
from stockalign.scratch import new_scratch_path, scratch_scope, materialize
from stockalign.session import run_concurrently
from stockalign.sources.batch_table import BUCKETS_SETTING, BatchTable
from stockalign.sources.files import FileSystem
from stockalign.sources.parquet import MissingTableError
from tests.support import (
    to_multiset,
    configured,
    executions,
    files_per_scan,
    create_df,
    count_shuffled_rows,
)

SCHEMA = columns("code", amount=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(
        spark, str(tmp_path / "table"), SCHEMA, key=["code"], compact_after=2
    )


def test_commit_replaces_rows_by_key_across_compaction(spark, table):
    table.create(create_df(spark, SCHEMA, [("a", 0), ("a", 0), ("b", 0), (None, 0)]))
    table.commit(
        1,
        create_df(spark, SCHEMA, [("a", 1)]),
        retire=create_df(spark, SCHEMA, [("a", 0), (None, 0)]),
    )
    table.commit(2, create_df(spark, SCHEMA, [("c", 2), ("c", 2)]))
    table.commit(3, create_df(spark, SCHEMA, [(None, 3), ("b", 3)]))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 1), ("b", 3), ("c", 2), ("c", 2), (None, 3)]
    )
    assert to_multiset(table.read(before=2)) == to_multiset([("a", 1), ("b", 0)])
    assert to_multiset(table.read_batch(2)) == to_multiset([("c", 2), ("c", 2)])
    assert len(table.current_folders()) == 2


def test_compaction_skips_large_base_and_preserves_deletes(spark, table):
    table.create(spark.range(20_000).selectExpr("string(id) AS code", "id AS amount"))
    base_folders = table.current_folders()
    for batch_id in range(1, 6):
        table.commit(
            batch_id,
            create_df(spark, SCHEMA, [("0", batch_id)]),
            retire=create_df(spark, SCHEMA, [(str(batch_id), 0)]),
        )
    assert table.current_folders()[2:] == base_folders
    assert to_multiset(table.read().filter("amount < 7")) == to_multiset(
        [("0", 5), ("6", 6)]
    )


def test_table_cleans_up_only_its_own_folders_and_reads_without_listing(
    spark, table, tmp_path
):
    replace(table).create(create_df(spark, SCHEMA, [("a", 0)]))
    for batch_id in range(1, 11):
        table.commit(
            batch_id, create_df(spark, SCHEMA, [(str(batch_id % 3), batch_id)])
        )
    assert len(list(tmp_path.glob("table/batch=*/since=*"))) <= 8
    assert (tmp_path / "table/batch=0/since=0").exists() and not (
        tmp_path / "table/batch=1"
    ).exists()
    with patch.object(
        FileSystem, "names", side_effect=AssertionError("the folders were listed")
    ):
        assert table.last_batch() == 10
        assert to_multiset(table.read()) == to_multiset(
            [("a", 0), ("2", 8), ("0", 9), ("1", 10)]
        )


def test_bucket_count_is_fixed_at_table_creation(spark, table, tmp_path):
    with configured(spark, {BUCKETS_SETTING: "0"}), pytest.raises(
        ValueError, match="at least 1"
    ):
        replace(table, bucket_by="code").create(create_df(spark, SCHEMA, []))
    with configured(spark, {BUCKETS_SETTING: "23"}):
        replace(table, bucket_by="code").create(
            spark.range(500).selectExpr("string(id) AS code", "id AS amount")
        )
    assert len(list(tmp_path.glob("table/batch=0/since=0/bucket=*"))) == 23

    reopened_table = replace(table, bucket_by="code")
    lookup_keys_df = create_df(spark, SCHEMA, [("7", 0), ("8", 0)])
    with configured(spark, {BUCKETS_SETTING: "5"}):
        reopened_table.commit(1, create_df(spark, SCHEMA, [("7", -7)]))
        with executions(spark) as sql_executions:
            assert to_multiset(reopened_table.look_up(lookup_keys_df)) == to_multiset(
                [("7", -7), ("8", 8)]
            )
    assert (
        max(
            file_count
            for execution in sql_executions
            for _, file_count in files_per_scan(spark, execution)
        )
        <= 3
    )


def test_large_table_read_does_not_shuffle_unchanged_or_replaced_rows(spark, table):
    def generate_df(num_keys, rows_per_key, salt):
        code_expr = f"nullif(string(id % {num_keys}), '0') AS code"
        return spark.range(num_keys * rows_per_key).selectExpr(
            code_expr, f"xxhash64(id, {salt}) AS amount"
        )

    base_df = generate_df(700, 1000, 0)
    batch1_df = generate_df(300, 2, 1)
    batch2_df = generate_df(100, 3, 2)
    batch3_df = generate_df(50, 1, 3)
    table.create(base_df)
    table.commit(1, batch1_df, retire=create_df(spark, SCHEMA, [("300", 0)]))
    table.commit(2, batch2_df, retire=create_df(spark, SCHEMA, [("100", 0)]))
    retained_rows = to_multiset(base_df.filter("int(code) > 300")) + to_multiset(
        batch1_df.filter("int(code) > 100")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), executions(
        spark
    ) as sql_executions:
        assert to_multiset(table.read()) == retained_rows + to_multiset(batch2_df)
    assert 0 < count_shuffled_rows(spark, sql_executions) < 70_000

    table.commit(3, batch3_df)
    assert to_multiset(table.read()) == retained_rows + to_multiset(
        batch2_df.filter("int(code) >= 50")
    ) + to_multiset(batch3_df)
    lookup_keys_df = create_df(spark, SCHEMA, [(None, 0), ("100", 0), ("300", 0)])
    assert to_multiset(table.look_up(lookup_keys_df)) == to_multiset(
        batch3_df.filter("code IS NULL")
    )


def test_create_and_commit_are_idempotent(spark, table):
    for amount in (1, 2):
        table.create(create_df(spark, SCHEMA, [("a", amount)]))
        table.commit(1, create_df(spark, SCHEMA, [("b", amount)]))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 1)])


def test_uncommitted_batch_is_not_visible_and_can_be_retried(spark, table, tmp_path):
    table.create(create_df(spark, SCHEMA, [("a", 0)]))
    with patch.object(FileSystem, "replace_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.commit(1, create_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    assert to_multiset(table.read()) == to_multiset([("a", 0)])
    for metadata_file in ("batch=1/since=1/_SUCCESS", "_folders.json"):
        (tmp_path / "table" / metadata_file).unlink()
    assert to_multiset(table.read()) == to_multiset([("a", 0)])
    table.commit(table.next_batch(), create_df(spark, SCHEMA, [("a", 2)]))
    assert to_multiset(table.read()) == to_multiset([("a", 2)])


def test_next_batch_raises_for_missing_table(table):
    with pytest.raises(MissingTableError):
        table.next_batch()


def test_source_with_missing_columns_is_rejected(spark, tmp_path):
    create_df(spark, "item string, depot string", [("A", "100")]).write.parquet(
        str(tmp_path / "erp_location.parquet")
    )
    with pytest.raises(ValueError, match=r"erp_location lacks .*'loc', 'lot', 'qty'"):
        StockQuarantine(
            ParquetSources(spark, str(tmp_path)), str(tmp_path / "out")
        ).run()


def test_every_input_row_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    sources = ParquetSources(spark, odd_dir)
    job = StockQuarantine(sources, str(tmp_path))
    job.run()
    input_dfs = {
        "erp": sources.read("erp_location"),
        "wms": filter_on_hand(sources.read("wms_unit")),
    }
    for source, input_df in input_dfs.items():
        compared_columns = (
            input_df.columns
            if source == "erp"
            else ["sku", "site", "quality", "lot", "qty"]
        )
        quarantined_df = (
            job.quarantine.read()
            .filter(f"source = '{source}'")
            .drop("source", "reason")
        )
        assert to_multiset(
            job.accepted[source].read().select(compared_columns)
        ) + to_multiset(quarantined_df) == to_multiset(
            input_df.select(compared_columns)
        )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark,
            lambda: materialize(spark.range(2)),
            lambda: materialize(spark.range(3)),
        )
        assert [df.count() for df in scoped_dfs] == [2, 3]
    fs = FileSystem(spark, "/")
    assert not any(fs.exists(path) for df in scoped_dfs for path in df.inputFiles())
    assert unscoped_df.count() == 1


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "test")
