"""Validation, posting and batching of generated and manually uploaded update files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators import preflight
from stockalign.operators.extract import sum_positions
from stockalign.operators.standardize import clean_positions
from stockalign.operators.uploads import post_uploads
from stockalign.plans.updates import (
    ResidualWriteOff,
    StockLedger,
    UpdateBatches,
    UploadIntake,
)
from stockalign.queries.common import Data, load_stock, report
from stockalign.queries.steps import update_records
from stockalign.scratch import new_scratch_path
from stockalign.session import run_concurrently
from stockalign.sources.update_file import write_update_file


def _load_valid_uploads(spark: SparkSession, data: Data) -> DataFrame:
    stock = load_stock(spark, data)
    intake = UploadIntake(spark, new_scratch_path(spark, "uploads"), stock.settings)
    intake.run(stock.sources.read("erp_upload"))
    return intake.valid.read()


@report
def apply_update_file(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the update file to a stored copy of the ERP stock, showing which positions it would overdraw."""
    stock = load_stock(spark, data)
    folder = new_scratch_path(spark, "stock-book")
    ledger = StockLedger(spark, folder)
    update_file = f"{folder}/erp_update_file.csv"
    run_concurrently(
        spark,
        lambda: ledger.create(stock.sources.read("erp_location")),
        lambda: write_update_file(update_records(spark, data), update_file),
    )
    ledger.apply(update_file)
    return ledger.read()


@report
def residual_write_off(spark: SparkSession, data: Data) -> DataFrame:
    """Return ERP-only stock, either written off in a separate update file or held for review."""
    return ResidualWriteOff(spark, new_scratch_path(spark, "write-off")).run(
        load_stock(spark, data)
    )


@report
def update_file_batches(
    spark: SparkSession, data: Data, batch_size: int = 250
) -> DataFrame:
    """Split the update file into numbered files per depot for batch loading, and return the manifest."""
    batches = UpdateBatches(spark, new_scratch_path(spark, "update-batches"))
    batches.write(update_records(spark, data), batch_size)
    return batches.manifest.read()


@report
def upload_validation(spark: SparkSession, data: Data) -> DataFrame:
    """Validate each line of the manual update files, returning its status and, if valid, its parsed values."""
    stock = load_stock(spark, data)
    intake = UploadIntake(spark, new_scratch_path(spark, "uploads"), stock.settings)
    validation_df = intake.run(stock.sources.read("erp_upload"))
    return validation_df.select(
        "line_id", "status", "depot", "item", "loc", "lot", "units"
    )


@report
def upload_posting(spark: SparkSession, data: Data) -> DataFrame:
    """Post valid manual withdrawals in order, rejecting duplicates and those that exceed the remaining stock."""
    stock = load_stock(spark, data)
    positions_df = sum_positions(clean_positions(stock.sources.read("erp_location")))
    return post_uploads(_load_valid_uploads(spark, data), positions_df)


@report
def stale_withdrawals(spark: SparkSession, data: Data) -> DataFrame:
    """Find update file positions that were changed or deleted in the ERP after its stock was extracted."""
    stock = load_stock(spark, data)
    locations_df, changes_df = (
        stock.sources.read(name) for name in ("erp_location", "erp_change")
    )
    return preflight.find_stale_withdrawals(
        update_records(spark, data), locations_df, changes_df
    )


@report
def double_withdrawals(spark: SparkSession, data: Data) -> DataFrame:
    """Find update file positions that also have a manual withdrawal."""
    return preflight.double_withdrawals(
        update_records(spark, data), _load_valid_uploads(spark, data)
    )
