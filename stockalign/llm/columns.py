"""Column helpers that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column with the same name.

    The struct is wrapped in a generator so that predicate pushdown does not inline it into downstream filters.
    """
    struct_col = unique_column_name(df, "fields")
    with_struct_df = df.select("*", explode_outer(array(struct)).alias(struct_col))
    fields = with_struct_df.schema[struct_col].dataType.names
    return with_struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes (possible in crawled text) with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def text_or_empty(column: str) -> Column:
    """Apply ``to_valid_utf8`` and replace null with an empty string."""
    return coalesce(to_valid_utf8(column), lit(""))
