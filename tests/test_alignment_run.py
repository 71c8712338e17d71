"""Tests for the staged alignment run: reruns, resuming, settings and the CLI."""

from __future__ import annotations

from dataclasses import replace

import pytest

from stockalign import (
    AlignmentRun,
    ParquetSources,
    RunAudit,
    Settings,
    Stock,
    cli,
    load_settings,
)
from stockalign.plans.alignment import ALL_STAGES, UPDATE_FILE
from stockalign.settings import (
    DEFAULT_SETTINGS,
    WITH_LOT,
    Flow,
    RecordConstants,
    WithdrawalRule,
)
from stockalign.sources.parquet import MissingTableError
from tests.support import to_multiset, write_tables


class RestrictedSources:
    """Parquet sources that raise ConnectionError for any table not listed in ``reachable``."""

    def __init__(self, spark, folder, *reachable):
        self.spark = spark
        self.folder = folder
        self.reachable = reachable

    def read(self, table):
        if table not in self.reachable:
            raise ConnectionError(table)
        return ParquetSources(self.spark, self.folder).read(table)


def create_single_lot_sources(spark, folder, wms_quantities, activity="ACT"):
    """Create source tables for a single purchase order lot.

    The ERP has 6 units in stock in depot 100, plus 4 in stock and 1 unavailable in depot 150.
    ``wms_quantities`` maps each quality code to its WMS quantity.
    """
    positions = [("100", "STOCK", 6), ("150", "STOCK", 4), ("150", "NDISP", 1)]
    tables = {
        "erp_location": [
            ("I", depot, location, "L", qty) for depot, location, qty in positions
        ],
        "erp_item": [("I", "A01")],
        "erp_po": [("150", "L")],
        "wms_unit": [
            (activity, "S1", "020", "I", quality, "L", qty)
            for quality, qty in wms_quantities.items()
        ],
    }
    return ParquetSources(spark, write_tables(folder, **tables))


def test_stale_withdrawals_are_not_exported_after_new_comparison(spark, tmp_path):
    AlignmentRun(
        create_single_lot_sources(spark, tmp_path / "first", {"STD": 2}), str(tmp_path)
    ).run(ALL_STAGES)
    run = AlignmentRun(
        create_single_lot_sources(spark, tmp_path / "second", {"STD": 9, "CAT": 0}),
        str(tmp_path),
    )
    run.run()
    assert not (tmp_path / "erp_update_file.csv").exists()
    for action in (
        lambda: run.run(["export"]),
        lambda: run.resume(["export"]),
        run.summary,
    ):
        with pytest.raises(
            MissingTableError,
            match="stock_regulation is outdated; run the regulation stage",
        ):
            action()
    with pytest.raises(MissingTableError, match="run the export stage"):
        run.read(UPDATE_FILE)

    run.run(["regulation", "export"])
    assert to_multiset(run.update_file_changes().drop("item", "lot")) == to_multiset(
        [
            ("100", "STOCK", 6, 1, "CHANGED"),
            ("150", "STOCK", 2, 0, "DROPPED"),
            ("150", "NDISP", 0, 1, "NEW"),
        ]
    )


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        (
            {"regulate_by_flags": True},
            [("150", "STOCK", 4), ("100", "STOCK", 1), ("150", "NDISP", 1)],
        ),
        (
            {"withdrawal_rules": DEFAULT_SETTINGS.flag_rules},
            [("150", "STOCK", 4), ("100", "STOCK", 1), ("150", "NDISP", 1)],
        ),
        ({"use_category_rules": True}, [("100", "STOCK", 5)]),
    ],
)
def test_update_file_reflects_flag_and_category_rules(
    spark, tmp_path, changes, expected
):
    sources = create_single_lot_sources(
        spark, tmp_path / "sources", {"STD": 5, "CAT": 0}
    )
    settings = Settings(**changes)
    AlignmentRun(sources, str(tmp_path), settings).run(["extraction", "preprocessing"])
    for stage in ("regulation", "export"):
        run = AlignmentRun(
            RestrictedSources(spark, sources.folder), str(tmp_path), settings
        )
        run.run([stage])
    assert to_multiset(
        run.read(UPDATE_FILE).select("WHLO", "WHSL", "STQI")
    ) == to_multiset(expected)


def test_flow_supports_custom_value_depot_and_split_columns(spark, tmp_path):
    flow = Flow(
        WITH_LOT,
        ("sku", "lot"),
        split_by=("depot",),
        erp_value="is_po_lot",
        depot_column="category",
    )
    sources = create_single_lot_sources(spark, tmp_path, {"STD": 5})
    settings = Settings(flows=(flow,), reconciled_depots=("STOCK", "NDISP"))
    run = AlignmentRun(sources, str(tmp_path), settings)
    run.run()
    for reconciliation_df in (
        run.read("stock_reconciliation"),
        Stock(sources, settings).reconciliation,
    ):
        po_line_counts_df = reconciliation_df.select(
            "depot", "stock_STOCK", "stock_NDISP", "gap"
        )
        assert to_multiset(po_line_counts_df) == to_multiset(
            [("100", 1, 0, 4), ("150", 1, 1, 3)]
        )


def test_rejects_unknown_stage(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="stages"):
        AlignmentRun(ParquetSources(spark, odd_dir), str(tmp_path)).run(["loading"])


def test_later_settings_files_override_earlier_ones(tmp_path):
    base = tmp_path / "base.toml"
    local = tmp_path / "local.toml"
    base.write_text(
        'activity = "A"\nexcluded_depots = []\n[[withdrawal_rules]]\ncategories = ["X"]\ndepots = ["1"]'
    )
    local.write_text(
        'activity = "B"\nregulated_depots = ["1"]\n[record_constants]\ncompany = 7'
    )
    assert load_settings(base, local) == replace(
        Settings(),
        activity="B",
        excluded_depots=(),
        regulated_depots=("1",),
        withdrawal_rules=(WithdrawalRule(("X",), ("1",)),),
        record_constants=RecordConstants(company=7),
    )


@pytest.mark.parametrize(
    "overrides",
    [
        {"depots": ["100"]},
        {"reconciled_depots": [100]},
        {"reconciled_depots": "100"},
        {"flows": []},
        {"flows": [{"lot_mode": "all"}]},
        {"flows": [{"lot_mode": "no_lot", "match_on": ["site"]}]},
        {"withdrawal_rules": [{"categories": ["STOCK"], "depots": ["100", "100"]}]},
        {"withdrawal_rules": [{"categories": ["STOCK"], "depots": ["500"]}]},
        {
            "withdrawal_rules": [
                {"categories": ["STOCK"], "depots": ["100"], "flags": ["is_heavy"]}
            ]
        },
        {
            "flag_rules": [
                {"categories": ["STOCK"], "depots": ["100"], "item_types": ["A01"]}
            ]
        },
        {"flows": [{"lot_mode": "no_lot", "split_by": ["site"]}]},
        {"flows": [{"lot_mode": "no_lot", "split_by": ["sku"]}]},
        {"flows": [{"lot_mode": "no_lot", "erp_value": "depot"}]},
        {"flows": [{"lot_mode": "no_lot", "wms_value": "weight"}]},
        {"flows": [{"lot_mode": "no_lot"}, {"lot_mode": "no_lot"}]},
        {"residual_flows": [{"lot_mode": "no_lot", "sum_wms": True}]},
        {"unmapped_erp_category": "STOCK"},
    ],
)
def test_rejects_invalid_settings(overrides):
    with pytest.raises(ValueError):
        Settings().updated(overrides)


def test_error_message_includes_unknown_lot_mode():
    with pytest.raises(ValueError, match="'all'"):
        Flow("all")


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_runs_all_stages_with_custom_settings(command, odd_dir, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        'record_constants.company = 7\nwithdrawal_rules = [{categories = ["STOCK"], depots = ["400"]}]'
    )
    command(
        "run",
        "--sources",
        odd_dir,
        "--output",
        tmp_path,
        "--stages",
        "all",
        "--settings",
        settings_path,
    )
    csv_text = (tmp_path / "erp_update_file.csv").read_text(encoding="utf-8")
    assert csv_text.count("\n7,400,") == csv_text.count("ECART") > 0

    command(
        "split",
        tmp_path / "erp_update_file.csv",
        "--output",
        tmp_path,
        "--batch-size",
        1,
    )
    assert len(
        list(tmp_path.glob("erp_update_batches/depot=400/*/*.csv"))
    ) == csv_text.count("ECART")


def test_cli_passes_settings_and_parameters_to_query(command, spark, tmp_path):
    sources = create_single_lot_sources(spark, tmp_path, {"STD": 3}, activity="OWN")
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('activity = "OWN"')
    query_args = [
        "query",
        "audit_depot_nonzero",
        "--sources",
        sources.folder,
        "--settings",
        settings_path,
    ]
    command(*query_args, "--set", "depot=150", "--output", tmp_path / "result")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "result")).select("qty_wms", "stock_150")
    ) == to_multiset([(3, 4)])
    with pytest.raises(SystemExit, match="depot"):
        command(*query_args, "--set", "site=S1")


def test_audit_traces_stored_run_without_sources_until_outdated(
    command, spark, tmp_path
):
    run = AlignmentRun(
        create_single_lot_sources(spark, tmp_path / "sources", {"STD": 3}),
        str(tmp_path / "run"),
    )
    run.run()
    (tmp_path / "sources").rename(tmp_path / "elsewhere")
    command("audit", run.folder, "--lot", "L", "--output", tmp_path)
    trace_df = spark.read.parquet(str(tmp_path / "trace_lot")).select("source", "gap")
    assert to_multiset(trace_df) == to_multiset(
        [
            *[("erp", None)] * 3,
            ("wms", None),
            ("reconciliation", -7),
            ("erp_only", None),
        ]
    )

    with pytest.raises(ValueError, match="other settings .*stock_200"):
        RunAudit(spark, run.folder, Settings(reconciled_depots=("200",)))
    run.tables["stock_reconciliation"].mark_outdated()
    with pytest.raises(MissingTableError, match="run the comparison stage"):
        command("audit", run.folder)


def test_cli_runs_archive_and_streaming_jobs(command, odd_dir, tmp_path):
    command(
        "backfill", "--sources", odd_dir, "--output", tmp_path, "--rerun", "2025-02-06"
    )
    command("history", "--sources", odd_dir, "--output", tmp_path)
    command("stream", "hourly_flows", "--sources", odd_dir, "--output", tmp_path)
    assert [path.name for path in tmp_path.glob("nightly_comparison/snapshot*")] == [
        "snapshot_date=2025-02-06"
    ]
    assert any(tmp_path.glob("erp_stock_history/**/*.parquet"))
    assert any(tmp_path.glob("hourly_flows/**/*.parquet"))
