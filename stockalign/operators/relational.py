"""Relational helpers shared by the stock operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode_outer,
    inline,
    lit,
    size,
    struct,
)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, so that null lots match each other.

    A null-safe join shuffles both sides even if one was just aggregated by the same keys. This plan
    shape lets adaptive query execution split skewed partitions.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_in_place(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left or anti ``join_on`` without a shuffle if both sides are co-partitioned by the keys.

    Uses a window because Spark shuffles for every null-safe join. A single task processes all rows of
    a key and buffers those from ``right`` in memory, so this is intended for pre-aggregated tables.
    """
    value_columns = [name for name in right.columns if name not in keys]
    packed_right = right.select(
        *keys, struct(lit(True).alias("_found"), *value_columns).alias("_partner")
    )
    # A union preserves its inputs' partitioning only if the key columns have no table qualifiers.
    key_aliases = {key: f"_key_{key}" for key in keys}
    combined = union_all(
        df.withColumnsRenamed(key_aliases) for df in (left, packed_right)
    )
    with_matches = combined.withColumn(
        "_partners",
        collect_list("_partner").over(Window.partitionBy(*key_aliases.values())),
    )
    left_rows = with_matches.filter(col("_partner").isNull()).withColumnsRenamed(
        {alias: key for key, alias in key_aliases.items()}
    )
    if how == "left_anti":
        return left_rows.filter(size("_partners") == 0).select(*left.columns)
    if how != "left":
        raise ValueError(f"a join in place is left or left_anti, not {how}")
    joined = left_rows.withColumn("_partner", explode_outer("_partners"))
    return joined.select(
        *left.columns, *(col("_partner")[name].alias(name) for name in value_columns)
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``, deduplicating its keys before the join."""
    return join_on(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return join_on(rows, other.select(*keys).distinct(), keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [expression.alias(name) for name, expression in expressions.items()]


def create_literal_df(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals, such as the rows a report must show even without data."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in zip(column_names, row)))
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def with_subtotals(
    rows: DataFrame, dimensions: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Compute numeric aggregates for every subset of the dimensions. Empty input yields a grand total of zeros."""
    cube = rows.cube(*dimensions).agg(*alias_columns(**aggregations))
    zero_totals = create_literal_df(
        rows.sparkSession, list(aggregations), [[0] * len(aggregations)]
    )
    return (
        union_all([cube, zero_totals])
        .groupBy(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
