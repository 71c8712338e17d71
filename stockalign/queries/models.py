"""Predictions and segments from models trained on the stock data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.models import gap_persistence
from stockalign.models.item_type import predict_item_types
from stockalign.models.linkage import link_residuals
from stockalign.models.segments import segment_skus
from stockalign.queries.common import Data, load_archive, load_stock, report
from stockalign.scratch import new_scratch_path


@report
def gap_persistence_model(spark: SparkSession, data: Data) -> DataFrame:
    """Backtest on the second-to-last night's gaps, returning predicted persistence probability and actual outcome."""
    archive = load_archive(spark, data)
    return gap_persistence.backtest(
        archive.compare(), archive.nights, new_scratch_path(spark, "persistence-model")
    )


@report
def gap_persistence_forecast(spark: SparkSession, data: Data) -> DataFrame:
    """Predict the probability that each of the latest night's gaps persists to the next night."""
    archive = load_archive(spark, data)
    return gap_persistence.forecast(
        archive.compare(), archive.nights, new_scratch_path(spark, "persistence-model")
    )


@report
def item_type_model(spark: SparkSession, data: Data) -> DataFrame:
    """Return each item's known type, if any, and the type predicted from its depots."""
    stock = load_stock(spark, data)
    return predict_item_types(stock.erp_lines, stock.settings.regulated_depots)


@report
def sku_gap_segments(spark: SparkSession, data: Data) -> DataFrame:
    """Segment similar SKUs, returning each SKU's segment and its shares of balanced and discrepant keys."""
    return segment_skus(load_stock(spark, data).comparison)


@report
def residual_link_model(spark: SparkSession, data: Data) -> DataFrame:
    """Link ERP-only and WMS-only keys one-to-one where they probably refer to the same goods."""
    return link_residuals(load_stock(spark, data).comparison)
