"""The main job: a staged pipeline from the source tables to the ERP update file."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from stockalign import schemas
from stockalign.functions.quantities import total
from stockalign.operators.allocate import (
    DEPOT_KEY,
    update_records,
    withdrawals_by_depot,
)
from stockalign.operators.bloom import roughly_keys_of
from stockalign.operators.classify import (
    categorize_wms,
    flag_erp,
    with_configured_category,
)
from stockalign.operators.preflight import compare_update_files
from stockalign.operators.reconcile import (
    reconcile,
    reconciliation_schema,
    find_residuals,
)
from stockalign.operators.regulate import regulate_stock, regulation_schema
from stockalign.operators.relational import alias_columns, union_all
from stockalign.operators.standardize import standardize_erp, standardize_wms
from stockalign.plans.stock import Stock
from stockalign.session import run_concurrently
from stockalign.settings import DEFAULT_SETTINGS, Settings
from stockalign.sources.files import FileSystem
from stockalign.sources.parquet import MissingTableError, ParquetTable, Sources
from stockalign.sources.update_file import (
    OUTDATED_SUFFIX,
    read_update_file,
    mark_update_file_outdated,
    write_update_file,
)

logger = logging.getLogger(__name__)

UPDATE_FILE = "erp_update_file"

# Pipeline stages in execution order, mapped to their outputs.
STAGES = {
    "extraction": ("erp_extraction", "wms_extraction"),
    "preprocessing": ("erp_preprocessing", "wms_preprocessing"),
    "comparison": ("stock_reconciliation", "erp_residuals"),
    "regulation": ("stock_regulation",),
    "export": (UPDATE_FILE,),
}
ALL_STAGES = tuple(STAGES)

# The stages that propose withdrawals are opt-in.
DEFAULT_STAGES = ("extraction", "preprocessing", "comparison")

# Bytes of stored extract data per bucket of the preprocessed tables, and therefore per task.
_BYTES_PER_BUCKET = 8 << 20

# The column summed to compute each table's control total.
_CONTROL_COLUMNS = {
    "erp_extraction": "qty_erp",
    "wms_extraction": "qty_wms",
    "erp_preprocessing": "qty_erp",
    "wms_preprocessing": "qty_wms",
    "stock_reconciliation": "gap",
    "erp_residuals": "qty_erp",
}


def _get_stage_outputs(stages: Collection[str]) -> list[str]:
    if not stages or not set(stages) <= STAGES.keys():
        raise ValueError(f"stages must be one or more of {ALL_STAGES}, not {stages}")
    return [
        output
        for stage, outputs in STAGES.items()
        if stage in stages
        for output in outputs
    ]


class StoredRun:
    """The outputs of one alignment run, stored in ``folder``. Only complete, up-to-date outputs can be read."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.update_file = f"{folder}/{UPDATE_FILE}.csv"
        table_schemas = {
            "erp_extraction": schemas.ERP_LINES_SCHEMA,
            "wms_extraction": schemas.WMS_ROWS_SCHEMA,
            "erp_preprocessing": schemas.FLAGGED_ERP_LINES_SCHEMA,
            "wms_preprocessing": schemas.CATEGORIZED_WMS_ROWS_SCHEMA,
            "stock_reconciliation": reconciliation_schema(
                settings.reconciled_depots, settings.flows
            ),
            "erp_residuals": schemas.RESIDUALS_SCHEMA,
            "stock_regulation": regulation_schema(settings),
        }
        self.tables = {
            name: ParquetTable(
                spark,
                f"{folder}/{name}",
                table_schemas[name],
                written_by=f"the {stage} stage",
            )
            for stage, stage_outputs in STAGES.items()
            for name in stage_outputs
            if name != UPDATE_FILE
        }
        # These tables' schemas depend on the settings, which may have changed since they were written.
        self._unchecked = {"stock_reconciliation", "stock_regulation"}

    def is_current(self, output: str) -> bool:
        """Return whether the output is complete and no upstream stage has run since it was written."""
        if output == UPDATE_FILE:
            return FileSystem(self.spark, self.folder).exists(self.update_file)
        return self.tables[output].is_current()

    def read(self, output: str) -> DataFrame:
        """Read a stored output. If it is missing or outdated, raise ``MissingTableError`` naming the stage to run."""
        if output == UPDATE_FILE:
            if not self.is_current(output):
                raise MissingTableError(
                    f"{self.update_file} is missing or outdated; run the export stage"
                )
            return read_update_file(self.spark, self.update_file)
        df = self.tables[output].read()
        if output in self._unchecked:
            self.tables[output].check_columns()
        return df

    def control_totals(self) -> DataFrame:
        """Return one row with counts and a control total for each stored table of the default stages."""
        return union_all(
            self.read(name).agg(
                *alias_columns(
                    dataset=lit(name),
                    row_count=count("*"),
                    sku_count=count_distinct("sku"),
                    lotless_rows=count_if(col("lot").isNull()),
                    control_total=total(control_column),
                )
            )
            for name, control_column in _CONTROL_COLUMNS.items()
        )

    def summary(self, by: Sequence[str] = ("depot",)) -> DataFrame:
        """Summarize stock, residuals and withdrawals by ``depot``, ``category`` or both. Requires all stages to have run."""
        one, qty = lit(1), col("qty_erp")
        withdrawals = withdrawals_by_depot(self.read("stock_regulation"))
        records = self.read(UPDATE_FILE).withColumnsRenamed(
            {"WHLO": "depot", "WHSL": "category"}
        )
        entries = union_all(
            [
                self.read("erp_preprocessing").select(
                    *by, *alias_columns(erp_lines=one, erp_qty=qty)
                ),
                self.read("erp_residuals").select(
                    *by, *alias_columns(residual_lines=one, residual_qty=qty)
                ),
                withdrawals.select(*by, col("amount").alias("withdraw_qty")),
                records.select(*by, *alias_columns(records=one, units=col("STQI"))),
            ]
        )
        return entries.groupBy(*by).agg(
            *(total(name).alias(name) for name in entries.columns[len(by) :])
        )

    def update_file_changes(self) -> DataFrame:
        """Compare the current update file, per position, with the one invalidated by the last rerun."""
        return compare_update_files(
            read_update_file(self.spark, self.update_file + OUTDATED_SUFFIX),
            self.read(UPDATE_FILE),
        )


class AlignmentRun(StoredRun):
    """A ``StoredRun`` that can also execute the stages that write its outputs.

    Each stage reads the stored tables of its upstream stages. Any stage can therefore be rerun
    independently, and only extraction reads the stock sources. Preprocessing buckets the ERP and WMS
    tables identically by key, so downstream stages do not shuffle them again.
    """

    def __init__(
        self, sources: Sources, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(sources.spark, folder, settings)
        self.sources = sources

    def run(self, stages: Collection[str] = DEFAULT_STAGES) -> None:
        """Run the stages in pipeline order, overwriting their previous outputs."""
        self.produce(_get_stage_outputs(stages))

    def resume(self, stages: Collection[str] = DEFAULT_STAGES) -> list[str]:
        """Resume an interrupted run of the stages and return the names of the reused outputs."""
        outputs = _get_stage_outputs(stages)
        self._outdate([name for name in outputs if not self.is_current(name)])
        reused = [name for name in outputs if self.is_current(name)]
        self._write([name for name in outputs if name not in reused])
        return reused

    def produce(self, outputs: Collection[str]) -> None:
        """Write only the named outputs.

        These and all downstream outputs are first marked as outdated, so that stale data from an earlier
        run is never mistaken for output of this one. The update file is invalidated by renaming it.
        """
        unknown = set(outputs) - set(_get_stage_outputs(ALL_STAGES))
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        self._outdate(outputs)
        self._write(outputs)

    def plan(self, output: str) -> DataFrame:
        """Build the DataFrame for an output from the sources or the stored upstream tables."""
        settings = self.settings
        stock = Stock(self.sources, self.settings)
        match output:
            case "erp_extraction":
                return standardize_erp(stock.erp_extract)
            case "wms_extraction":
                return standardize_wms(stock.wms_extract)
            case "erp_preprocessing":
                erp_lines = with_configured_category(
                    self.read("erp_extraction"), settings
                )
                return flag_erp(erp_lines, stock.purchase_orders, settings)
            case "wms_preprocessing":
                return categorize_wms(self.read("wms_extraction"), settings)
            case "erp_update_file":
                regulation = self.read("stock_regulation")
                erp_lines = self.read("erp_preprocessing")
                apply_bloom_filter = roughly_keys_of(
                    withdrawals_by_depot(regulation), DEPOT_KEY
                )
                return update_records(
                    regulation, apply_bloom_filter(erp_lines), settings.record_constants
                )

        wms_rows = self.read("wms_preprocessing")
        erp_lines = self.read("erp_preprocessing")
        match output:
            case "stock_reconciliation":
                return reconcile(
                    wms_rows,
                    erp_lines,
                    settings.reconciled_depots,
                    settings.flows,
                    in_place=True,
                )
            case "erp_residuals":
                return find_residuals(
                    erp_lines, wms_rows, settings.residual_flows, in_place=True
                )
            case "stock_regulation":
                return regulate_stock(wms_rows, erp_lines, settings, in_place=True)
        raise ValueError(f"unknown output: {output}")

    def _outdate(self, outputs: Collection[str]) -> None:
        outdated: list[str] = []
        for stage_outputs in STAGES.values():
            outdated += (
                stage_outputs
                if outdated
                else [name for name in stage_outputs if name in outputs]
            )
        for name in reversed(outdated):
            if name == UPDATE_FILE:
                mark_update_file_outdated(self.spark, self.update_file)
            else:
                self.tables[name].mark_outdated()

    def _write(self, outputs: Collection[str]) -> None:
        for stage_outputs in STAGES.values():
            write_tasks = [
                partial(self._write_one, name)
                for name in stage_outputs
                if name in outputs
            ]
            run_concurrently(self.spark, *write_tasks)

    def _write_one(self, output: str) -> None:
        logger.info("writing %s", output)
        if output == UPDATE_FILE:
            write_update_file(self.plan(output), self.update_file)
        else:
            num_buckets = (
                self._bucket_count() if output in STAGES["preprocessing"] else None
            )
            self.tables[output].write(self.plan(output), num_buckets)
            self._unchecked.discard(output)

    def _bucket_count(self) -> int:
        fs = FileSystem(self.spark, self.folder)
        total_bytes = sum(
            fs.size(self.tables[name].path)
            for name in STAGES["extraction"]
            if self.is_current(name)
        )
        return max(
            self.spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_BUCKET
        )
