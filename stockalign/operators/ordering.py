"""Skew-resistant ranks and running totals that stay parallel regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    collect_list,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stockalign.functions.quantities import coalesce_zero
from stockalign.operators.relational import join_on
from stockalign.scratch import materialize_with_metric
from stockalign.session import get_shuffle_partitions

# Sample sizes for estimating slice bounds. They affect only how evenly the slices are balanced.
_SAMPLE_PER_SLICE, _LARGEST_SAMPLE = 100, 400_000


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add an inclusive running total per group for each measure, named after its keyword.

    Rows are sorted ascending by ``order``, nulls first; negate a number to sort descending. The running
    total of ``lit(1)`` is a row number. Null measures count as zero, and an empty ``group`` means the
    whole table. Ties are broken arbitrarily, but consistently across reads of the result.

    A plain window would send a whole group to one task. Instead, the rows are materialized and shuffled
    once into range partitions (slices) of roughly equal size, regardless of group boundaries. Each
    slice is summed independently, then offset by the group's totals from earlier slices.
    """
    return _compute_running_totals(
        *_materialize_with_row_ids(df), group, order, measures
    )


def with_running_and_grand_totals(
    df: DataFrame, order: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add ungrouped running totals (see ``with_running_totals``) and each grand total as ``all_<keyword>``."""
    materialized, row_count = _materialize_with_row_ids(df)
    grand_totals = {
        f"all_{name}": materialized.agg(F.sum(coalesce_zero(measure))).scalar()
        for name, measure in measures.items()
    }
    return _compute_running_totals(
        materialized, row_count, [], order, measures
    ).withColumns(grand_totals)


def _materialize_with_row_ids(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` with a stable ``_row`` tiebreaker and return it with its row count."""
    return materialize_with_metric(
        df.withColumn("_row", monotonically_increasing_id()), count("*")
    )


def _compute_running_totals(
    materialized: DataFrame,
    row_count: int,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, Column],
) -> DataFrame:
    num_slices = get_shuffle_partitions(materialized.sparkSession)
    sort_cols = [*order, "_row"]
    group_key = _as_struct(group)
    sort_key = struct(group_key.alias("group"), _as_struct(sort_cols).alias("turn"))
    bounds, boundary_hashes = _compute_slice_bounds(
        materialized, row_count, sort_key, num_slices
    )

    running_window = (
        Window.partitionBy("_slice", *group)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        name: F.sum(coalesce_zero(measure)).over(running_window)
        for name, measure in measures.items()
    }
    summed = (
        _assign_slices(materialized, sort_key, bounds)
        .repartitionById(num_slices, "_slice")
        .withColumns(local_totals)
    )

    boundary_rows = _assign_slices(
        materialized.filter(xxhash64(group_key).isin(boundary_hashes)), sort_key, bounds
    )
    joined = join_on(
        summed,
        broadcast(_compute_slice_offsets(boundary_rows, group, measures)),
        [*group, "_slice"],
        "left",
    )
    totals = [
        (F.col(name) + coalesce_zero(f"_carried_{name}")).alias(name)
        for name in measures
    ]
    return joined.select(*materialized.drop("_row").columns, *totals)


def _as_struct(cols: Sequence[Column | str]) -> Column:
    fields = [F.col(col) if isinstance(col, str) else col for col in cols] or [lit(0)]
    return struct(*(field.alias(f"part_{index}") for index, field in enumerate(fields)))


def _compute_slice_bounds(
    materialized: DataFrame, row_count: int, sort_key: Column, num_slices: int
) -> tuple[list[str], list[int]]:
    """Return the sorted slice boundary keys as JSON strings, and the hashes of their groups."""
    sample_size = min(num_slices * _SAMPLE_PER_SLICE, _LARGEST_SAMPLE)
    sample = materialized.filter(
        pmod(xxhash64("_row"), lit(row_count + 1)) < sample_size
    ).select(sort_key.alias("key"))
    sorted_keys = sample.agg(sort_array(collect_list("key")).alias("keys"))
    step = ceil(size("keys") / num_slices)
    array_type = ArrayType(sample.schema["key"].dataType)
    boundary_keys = F.filter("keys", lambda _, index: (index > 0) & (index % step == 0))
    # Hash the groups after a JSON round trip, since serialization may round a key.
    hashes = transform(
        from_json(to_json(boundary_keys), array_type),
        lambda key: xxhash64(key["group"]),
    )
    bounds, boundary_hashes = sorted_keys.select(
        transform(boundary_keys, lambda key: to_json(key)), array_distinct(hashes)
    ).first()
    return bounds, boundary_hashes


def _assign_slices(df: DataFrame, sort_key: Column, bounds: list[str]) -> DataFrame:
    """Add ``_slice``, the number of bounds below the row's key, using binary search.

    Each step is a separate projection, because Spark compiles projections but interprets a loop in a lambda.
    """
    # Cast the key to the bounds' nullable type once to avoid copying it at every step.
    array_type = ArrayType(df.select(sort_key).schema.toNullable()[0].dataType)
    df = df.withColumns(
        {"_key": sort_key.cast(array_type.elementType), "_slice": lit(0)}
    )
    for power in reversed(range(len(bounds).bit_length())):
        midpoints = ",".join(bounds[(1 << power) - 1 :: 2 << power])
        is_above = get(from_json(lit(f"[{midpoints}]"), array_type), "_slice") < F.col(
            "_key"
        )
        df = df.withColumn(
            "_slice", 2 * F.col("_slice") + when(is_above, 1).otherwise(0)
        )
    return df.drop("_key")


def _compute_slice_offsets(
    boundary_rows: DataFrame, group: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Compute each group's totals over the preceding slices.

    Only the groups at a slice's two bounds can span slices, so there are about two rows per slice.
    """
    slice_totals = boundary_rows.groupBy(*group, "_slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    # Fall back to a constant partition key: Spark warns about unpartitioned windows, even over one row per slice.
    group_window = Window.partitionBy(*group or [F.col("_slice") >= 0])
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return slice_totals.select(
        *group,
        "_slice",
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in measures
        ),
    )
