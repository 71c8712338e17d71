"""Update file jobs: splitting into batches, validating manual uploads, and posting to the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from stockalign.operators.allocate import (
    BATCH_KEY,
    DEPOT_KEY,
    to_update_records,
    batch_manifest,
    assign_batches,
)
from stockalign.operators.extract import sum_positions
from stockalign.operators.preflight import to_withdrawals
from stockalign.operators.standardize import clean_positions
from stockalign.operators.uploads import NON_ERROR_STATUSES, VALID, validate_uploads
from stockalign.operators.write_off import WRITE_OFF, compute_residual_write_offs
from stockalign.plans.stock import Stock
from stockalign.schemas import (
    LONG,
    POSITION_KEY,
    QUANTITY,
    TEXT,
    TIMESTAMP,
    columns,
    extend_schema,
)
from stockalign.scratch import checkpoint_eagerly, materialize
from stockalign.session import run_concurrently
from stockalign.settings import DEFAULT_SETTINGS, Settings
from stockalign.sources.batch_table import BatchTable
from stockalign.sources.parquet import ParquetTable
from stockalign.sources.update_file import (
    read_update_file,
    mark_update_file_outdated,
    write_update_file,
    write_update_files,
)

_MANIFEST_SCHEMA = columns(
    "depot", batch_no=LONG, records=LONG, units=LONG, first_item=TEXT, last_item=TEXT
)
_UPLOAD_LINE_SCHEMA = columns(line_id=LONG, file_name=TEXT, uploaded_at=TIMESTAMP)
_VALID_LINES_SCHEMA = extend_schema(
    _UPLOAD_LINE_SCHEMA, **dict.fromkeys(POSITION_KEY, TEXT), units=LONG
)
_REJECTED_LINES_SCHEMA = extend_schema(_UPLOAD_LINE_SCHEMA, raw_line=TEXT, status=TEXT)
_LEDGER_SCHEMA = columns(*POSITION_KEY, qty_before=QUANTITY, withdrawn=LONG)
_JOURNAL_SCHEMA = columns(*POSITION_KEY, "fingerprint", withdrawn=LONG)
_HELD_LINES_SCHEMA = columns(
    *DEPOT_KEY, line_rank=LONG, sku_erp=TEXT, take=QUANTITY, units=LONG, outcome=TEXT
)


class UpdateBatches:
    """Splits update records into numbered batch files per depot and writes a manifest."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.path = f"{base_dir}/erp_update_batches"
        # The manifest is written last, inside the output directory, so it never describes another run's files.
        self.manifest = ParquetTable(spark, f"{self.path}/manifest", _MANIFEST_SCHEMA)

    def write(self, records_df: DataFrame, batch_size: int = 250) -> None:
        """Write one CSV file per batch under ``depot=<depot>/batch_no=<n>``, overwriting all previous batches."""
        batched_df = assign_batches(records_df, batch_size)
        write_update_files(batched_df, self.path, BATCH_KEY, order="record_no")
        self.manifest.write(batch_manifest(batched_df))


class ResidualWriteOff:
    """Writes a separate update file for stock entirely absent from the WMS, and a review table of uncertain cases."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.file = f"{base_dir}/erp_write_off_file.csv"
        self.review = ParquetTable(
            spark, f"{base_dir}/write_off_review", _HELD_LINES_SCHEMA
        )

    def run(self, stock: Stock) -> DataFrame:
        """Overwrite both outputs and return all their lines, each with its ``outcome``."""
        mark_update_file_outdated(self.spark, self.file)
        stock = stock.with_erp_pinned()
        lines_df = materialize(
            compute_residual_write_offs(
                stock.comparison, stock.regulated_erp_lines, stock.settings
            )
        )
        is_write_off = col("outcome") == WRITE_OFF
        self.review.write(lines_df.filter(~is_write_off))
        write_update_file(
            to_update_records(
                lines_df.filter(is_write_off), stock.settings.record_constants
            ),
            self.file,
        )
        return lines_df


class UploadIntake:
    """Validates manually created update files and splits their lines into a typed table and a quarantine table."""

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.settings = settings
        self.valid = ParquetTable(
            spark, f"{base_dir}/upload_lines", _VALID_LINES_SCHEMA
        )
        self.quarantine = ParquetTable(
            spark, f"{base_dir}/upload_quarantine", _REJECTED_LINES_SCHEMA
        )

    def run(self, uploads_df: DataFrame) -> DataFrame:
        """Write both tables and return every line with its status. Blank lines and headers are not written."""
        checked_df = checkpoint_eagerly(
            validate_uploads(uploads_df, self.settings.record_constants)
        )
        status = col("status")
        run_concurrently(
            uploads_df.sparkSession,
            lambda: self.valid.write(checked_df.filter(status == VALID)),
            lambda: self.quarantine.write(
                checked_df.filter(~status.isin(*NON_ERROR_STATUSES))
            ),
        )
        return checked_df


class StockLedger:
    """A stored copy of the ERP positions, to which update files are posted before they are sent."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.table = BatchTable(
            spark, f"{base_dir}/stock_book", _LEDGER_SCHEMA, key=POSITION_KEY
        )
        self.journal = BatchTable(
            spark, f"{base_dir}/stock_book_journal", _JOURNAL_SCHEMA
        )

    def create(self, locations_df: DataFrame) -> None:
        """Initialize the ledger with one row per normalized position, unless it already exists."""
        positions_df = sum_positions(clean_positions(locations_df)).withColumnRenamed(
            "qty", "qty_before"
        )
        self.table.create(positions_df.withColumn("withdrawn", lit(0)))

    def apply(self, update_file_path: str) -> bool:
        """Post a file's withdrawals and return ``True``, or return ``False`` if the same records were already posted."""
        self.table.add_up(self.journal)
        records_df = read_update_file(self.spark, update_file_path)
        fingerprint = _fingerprint(records_df)
        if not self.journal.read().filter(col("fingerprint") == fingerprint).isEmpty():
            return False
        entries_df = to_withdrawals(records_df).withColumn(
            "fingerprint", lit(fingerprint)
        )
        self.journal.commit(self.table.next_batch(), entries_df)
        self.table.add_up(self.journal)
        return True

    def read(self) -> DataFrame:
        """Return each position before and after withdrawals. Positions found only in update files start at zero."""
        qty_after = col("qty_before") - col("withdrawn")
        is_overdrawn = (col("withdrawn") > 0) & (qty_after < 0)
        return self.table.read().withColumns(
            {"qty_after": qty_after, "overdrawn": is_overdrawn}
        )


def _fingerprint(records_df: DataFrame) -> str:
    """Return an order-independent fingerprint built from the row count and a checksum."""
    count, checksum = records_df.agg(
        F.count("*"), F.sum(xxhash64(*records_df.columns).cast(QUANTITY))
    ).first()
    return f"{count}:{checksum}"
