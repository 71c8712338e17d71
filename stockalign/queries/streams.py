"""Queries that run a streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.queries.common import Data, load_stock, report
from stockalign.scratch import new_scratch_path
from stockalign.sources.parquet import ParquetSources
from stockalign.streaming.job import StreamJob
from stockalign.streaming.live_gaps import LiveGaps
from stockalign.streaming.movements import ActivitySessions, HourlyFlows, MovementIngest
from stockalign.streaming.negative_stock import NegativeStockAlerts
from stockalign.streaming.nightly_residuals import NightlyResiduals
from stockalign.streaming.postings import PostingExceptions


def _run_stream_job(job: type[StreamJob], spark: SparkSession, data: Data) -> DataFrame:
    stock = load_stock(spark, data)
    if not isinstance(stock.sources, ParquetSources):
        raise ValueError("a stream needs a folder in which files arrive")
    return job(
        stock.sources, new_scratch_path(spark, "stream"), stock.settings
    ).catch_up()


@report
def stream_movement_ingest(spark: SparkSession, data: Data) -> DataFrame:
    """Ingest each WMS movement into a cleaned table exactly once, regardless of late or duplicate delivery."""
    return _run_stream_job(MovementIngest, spark, data)


@report
def stream_hourly_flows(spark: SparkSession, data: Data) -> DataFrame:
    """Compute hourly inbound and outbound totals per site and category."""
    return _run_stream_job(HourlyFlows, spark, data)


@report
def stream_live_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Return the gaps that are open after processing the ERP and WMS feeds."""
    return _run_stream_job(LiveGaps, spark, data)


@report
def stream_posting_exceptions(spark: SparkSession, data: Data) -> DataFrame:
    """Find WMS movements with late, missing or duplicate ERP postings."""
    return _run_stream_job(PostingExceptions, spark, data)


@report
def stream_negative_stock(spark: SparkSession, data: Data) -> DataFrame:
    """Return an alert for each movement that took a WMS balance below zero."""
    return _run_stream_job(NegativeStockAlerts, spark, data)


@report
def stream_busy_periods(spark: SparkSession, data: Data) -> DataFrame:
    """Return activity sessions per SKU and site, during which stock counts are unreliable."""
    return _run_stream_job(ActivitySessions, spark, data)


@report
def stream_nightly_residuals(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each night's residuals, regardless of the arrival order of the ERP and WMS extracts."""
    return _run_stream_job(NightlyResiduals, spark, data)
