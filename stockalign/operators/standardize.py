"""Standardize ERP and WMS extracts to common column names, clean codes and decimal quantities. No rows are dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from stockalign.functions.quantities import coalesce_zero, parse_quantity
from stockalign.functions.text import clean_optional, clean_text, resolve_sku


def _parse_quantity(extract: DataFrame) -> Column:
    """Return ``qty`` as a decimal (archives store it as text). Null or unparseable values become zero."""
    is_decimal = isinstance(extract.schema["qty"].dataType, DecimalType)
    return coalesce_zero(col("qty") if is_decimal else parse_quantity("qty"))


def standardize_erp(extract: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Standardize a raw ERP extract, using each line's location as its category. The ``keep`` columns come first."""
    return extract.select(
        *keep,
        resolve_sku("alias_sku", "item").alias("sku"),
        clean_text("item").alias("sku_erp"),
        clean_optional("lot").alias("lot"),
        clean_text("depot").alias("depot"),
        clean_text("loc").alias("category"),
        clean_text("item_type").alias("item_type"),
        _parse_quantity(extract).alias("qty_erp"),
    )


def standardize_wms(extract: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Standardize a raw WMS extract. The ``keep`` columns come first."""
    return extract.select(
        *keep,
        clean_text("sku").alias("sku"),
        clean_optional("lot").alias("lot"),
        clean_text("quality").alias("quality"),
        _parse_quantity(extract).alias("qty_wms"),
    )


def clean_positions(locations: DataFrame) -> DataFrame:
    """Clean the codes of ERP stock rows without any joins, so that each row is counted exactly once."""
    return locations.select(
        *(clean_text(name).alias(name) for name in ("item", "depot", "loc")),
        clean_optional("lot").alias("lot"),
        _parse_quantity(locations).alias("qty"),
    )
