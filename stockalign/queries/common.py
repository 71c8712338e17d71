"""Shared helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, DoubleType

from stockalign.plans.alignment import AlignmentRun
from stockalign.plans.archive import Archive
from stockalign.plans.stock import Stock
from stockalign.schemas import columns, conform_to_schema
from stockalign.scratch import new_scratch_path
from stockalign.sources.parquet import ParquetSources

Arguments = ParamSpec("Arguments")

# Either a source table directory (uses the default settings) or a Stock with its own sources and settings.
Data = str | Stock


def report(query: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Wrap a query to cast its decimal columns to double. Quantities stay exact until this final step."""

    @wraps(query)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        result_df = query(*args, **kwargs)
        column_types = {field.name: field.dataType for field in result_df.schema}
        type_overrides = {
            name: DoubleType()
            for name, dtype in column_types.items()
            if isinstance(dtype, DecimalType)
        }
        return conform_to_schema(result_df, columns(**column_types | type_overrides))

    return wrapper


def load_stock(spark: SparkSession, data: Data) -> Stock:
    """Resolve ``data`` to a ``Stock``, which holds its sources, settings and lazy stock views."""
    return data if isinstance(data, Stock) else Stock(ParquetSources(spark, data))


def load_archive(spark: SparkSession, data: Data) -> Archive:
    """Load the archive of nightly extracts for ``data``."""
    stock = load_stock(spark, data)
    return Archive(stock.sources, stock.settings)


def create_alignment_run(spark: SparkSession, data: Data) -> AlignmentRun:
    """Create an alignment run with a new scratch path, without writing any output yet."""
    stock = load_stock(spark, data)
    return AlignmentRun(
        stock.sources, new_scratch_path(spark, "alignment"), stock.settings
    )
