"""Reconcile ERP stock with warehouse stock."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from stockalign.plans.alignment import ALL_STAGES, DEFAULT_STAGES, AlignmentRun
from stockalign.plans.archive import Archive, Backfill, StockHistory
from stockalign.plans.audit import RunAudit
from stockalign.plans.nightly_updates import NightlyUpdates
from stockalign.plans.stock import Stock
from stockalign.plans.updates import ResidualWriteOff, UpdateBatches
from stockalign.queries.catalog import QUERIES
from stockalign.session import build_session
from stockalign.settings import load_settings
from stockalign.sources.database import Database, DatabaseSources
from stockalign.sources.parquet import ParquetSources
from stockalign.sources.update_file import read_update_file
from stockalign.streaming.live_gaps import LiveGaps
from stockalign.streaming.movements import ActivitySessions, HourlyFlows, MovementIngest
from stockalign.streaming.negative_stock import NegativeStockAlerts
from stockalign.streaming.nightly_residuals import NightlyResiduals
from stockalign.streaming.postings import PostingExceptions
from stockalign.streaming.reconciliation import LiveReconciliation

STREAM_JOBS = {
    job.name: job
    for job in (
        MovementIngest,
        HourlyFlows,
        ActivitySessions,
        NegativeStockAlerts,
        PostingExceptions,
        LiveGaps,
        LiveReconciliation,
        NightlyResiduals,
    )
}

_SOURCES_HELP = "folder with one <table>.parquet per source table"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockalign").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockalign", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    settings_options = argparse.ArgumentParser(add_help=False)
    settings_options.add_argument(
        "--settings",
        nargs="+",
        default=[],
        metavar="TOML",
        help="overrides; later files win",
    )
    output_options = argparse.ArgumentParser(add_help=False, parents=[settings_options])
    output_options.add_argument(
        "--output", required=True, help="folder for the stored tables"
    )
    report_options = argparse.ArgumentParser(add_help=False, parents=[settings_options])
    report_options.add_argument(
        "--output",
        help="new Parquet folder for the whole result; without one, show a preview",
    )
    parquet_options = argparse.ArgumentParser(add_help=False)
    parquet_options.add_argument("--sources", required=True, help=_SOURCES_HELP)
    source_options = argparse.ArgumentParser(add_help=False)
    source_group = source_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sources", help=_SOURCES_HELP)
    source_group.add_argument(
        "--databases",
        metavar="TOML",
        help="JDBC connections, in the tables [erp] and [wms]",
    )

    run = add_command("run", _run, source_options, output_options)
    run.add_argument(
        "--stages", nargs="+", choices=[*ALL_STAGES, "all"], default=DEFAULT_STAGES
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep what an interrupted run has completed",
    )

    audit = add_command("audit", _audit, report_options)
    audit.add_argument("run", help="folder of the stored run")
    audit.add_argument("--lot", help="show only the trace of this lot")
    audit.add_argument("--sku", help="show only the trace of this sku")
    audit.add_argument(
        "--depot", default="400", help="the depot whose rows get a view of their own"
    )

    add_command("write-off", _write_off, source_options, output_options)

    split = add_command("split", _split)
    split.add_argument("update_file")
    split.add_argument(
        "--output", required=True, help="folder for the batches and their manifest"
    )
    split.add_argument("--batch-size", type=int, default=250, help="records per file")

    backfill = add_command("backfill", _backfill, parquet_options, output_options)
    backfill.add_argument(
        "--rerun",
        nargs="+",
        type=date.fromisoformat,
        metavar="DATE",
        help="replace these instead",
    )

    nightly = add_command("nightly", _nightly, parquet_options, output_options)
    nightly.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        metavar="DATE",
        help="replace only these",
    )

    history = add_command("history", _history, parquet_options)
    history.add_argument("--output", required=True, help="folder of the history")

    stream = add_command("stream", _stream, parquet_options, output_options)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        help="an interval such as '1 minute'; without one, stop once caught up",
    )

    query = add_command("query", _query, source_options, report_options)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="parameters, as `list` shows them",
    )

    add_command("list", _list_queries)
    return parser


def _build_stock(args: argparse.Namespace) -> Stock:
    settings = load_settings(*args.settings)
    if args.sources:
        return Stock(ParquetSources(build_session(), args.sources), settings)
    connections = tomllib.loads(Path(args.databases).read_text(encoding="utf-8"))
    databases = {
        system: Database(**connection) for system, connection in connections.items()
    }
    return Stock(
        DatabaseSources(build_session(), settings=settings, **databases), settings
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _get_query_parameters(query: Callable) -> dict[str, object]:
    """Return the query-specific parameters and their default values."""
    return {
        name: param.default
        for name, param in list(inspect.signature(query).parameters.items())[2:]
    }


def _run(args: argparse.Namespace) -> None:
    """Run the alignment pipeline or a subset of its stages."""
    stock = _build_stock(args)
    run = AlignmentRun(stock.sources, args.output, stock.settings)
    stages = ALL_STAGES if "all" in args.stages else args.stages
    if args.resume:
        run.resume(stages)
    else:
        run.run(stages)
    if set(stages) >= set(DEFAULT_STAGES):
        run.control_totals().show(truncate=False)
    if set(stages) >= set(ALL_STAGES):
        run.summary().orderBy("depot").show(truncate=False)


def _audit(args: argparse.Namespace) -> None:
    """Trace a lot or SKU in a stored run, or output all its audit reports, without reading the sources."""
    audit = RunAudit(build_session(), args.run, load_settings(*args.settings))
    reports = {}
    if args.lot is not None:
        reports["trace_lot"] = audit.trace_lot(args.lot)
    if args.sku is not None:
        reports["trace_sku"] = audit.trace_sku(args.sku)
    for name, report in (
        reports or audit.reports(*audit.worst_lot(), args.depot)
    ).items():
        print(name)
        _write_or_show(report, args.output and f"{args.output}/{name}")


def _write_off(args: argparse.Namespace) -> None:
    """Generate a second update file to write off stock that is entirely missing from the warehouse."""
    stock = _build_stock(args)
    ResidualWriteOff(stock.sources.spark, args.output).run(stock).groupBy(
        "outcome"
    ).sum("units").show()


def _split(args: argparse.Namespace) -> None:
    """Split an update file into numbered batch files per depot."""
    spark = build_session()
    UpdateBatches(spark, args.output).write(
        read_update_file(spark, args.update_file), args.batch_size
    )


def _backfill(args: argparse.Namespace) -> None:
    """Backfill comparisons for archived snapshot dates that have no stored results."""
    archive = Archive(
        ParquetSources(build_session(), args.sources), load_settings(*args.settings)
    )
    backfill = Backfill(archive, args.output)
    if args.rerun:
        backfill.rerun(args.rerun)
    else:
        backfill.run()


def _nightly(args: argparse.Namespace) -> None:
    """Write an update file for each archived snapshot date with valid extracts."""
    archive = Archive(
        ParquetSources(build_session(), args.sources), load_settings(*args.settings)
    )
    NightlyUpdates(archive, args.output).run(args.dates)


def _history(args: argparse.Namespace) -> None:
    """Update the ERP stock history through the latest archived snapshot."""
    spark = build_session()
    StockHistory(spark, args.output).catch_up(
        ParquetSources(spark, args.sources).read("erp_snapshot")
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    sources = ParquetSources(build_session(), args.sources)
    job = STREAM_JOBS[args.name](sources, args.output, load_settings(*args.settings))
    job.start(args.every).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query and show or write its result."""
    query = QUERIES[args.name]
    defaults = _get_query_parameters(query)
    overrides = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in args.set):
        if name not in defaults:
            raise SystemExit(
                f"{args.name} takes the parameters {list(defaults)}, not {name!r}"
            )
        param_type = type(defaults[name])
        overrides[name] = param_type(
            raw_value.split(",") if param_type is tuple else raw_value
        )
    stock = _build_stock(args)
    _write_or_show(query(stock.sources.spark, stock, **overrides), args.output)


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        parameters = "".join(
            f" [{parameter}]" for parameter in _get_query_parameters(query)
        )
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}{parameters}")
