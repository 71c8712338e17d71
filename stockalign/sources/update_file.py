"""Read and write the CSV files loaded by the ERP's update interface."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
)

from stockalign.functions.records import to_csv_record, parse_csv_record
from stockalign.operators.ordering import with_running_totals
from stockalign.operators.relational import alias_columns
from stockalign.schemas import UPDATE_RECORDS_SCHEMA, conform_to_schema
from stockalign.scratch import materialize
from stockalign.sources.files import FileSystem
from stockalign.sources.parquet import create_overwrite_writer

# Suffix for files that must no longer be loaded.
OUTDATED_SUFFIX = ".outdated"

_HEADER = ",".join(UPDATE_RECORDS_SCHEMA.names)

# A quote left open for more than this many lines is treated as unclosed.
_MAX_LINES_PER_RECORD = 10_000

# Escape quotes by doubling them, write empty strings unquoted, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "compression": "none",
    "maxRecordsPerFile": 0,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_update_file(records_df: DataFrame, path: str) -> None:
    """Write the records to a single CSV file with a header, overwriting any existing file.

    Records are formatted in parallel, then written by one task because a single file is written sequentially.
    """
    fs = FileSystem(records_df.sparkSession, path)
    lines_df = (
        conform_to_schema(records_df, UPDATE_RECORDS_SCHEMA)
        .select(to_csv_record(UPDATE_RECORDS_SCHEMA.names).alias("line"))
        .repartition(1)
    )
    header = when(monotonically_increasing_id() == 0, _HEADER)
    with fs.staging_folder(beside=path) as staging_path:
        writer = lines_df.select(concat_ws("\n", header, "line")).write.option(
            "maxRecordsPerFile", 0
        )
        writer.text(f"{staging_path}/file", compression="none", lineSep="\n")
        _publish(fs, f"{staging_path}/file", path)


def write_update_file_per_value(
    records_df: DataFrame, column: str, paths_by_value: Mapping[str, str]
) -> None:
    """Write one file per listed column value in a single pass, in the same format as ``write_update_file``."""
    if not paths_by_value:
        return
    first_path = next(iter(paths_by_value.values()))
    fs = FileSystem(records_df.sparkSession, first_path)
    with fs.staging_folder(beside=first_path) as staging_path:
        write_update_files(records_df, f"{staging_path}/files", [column], order=column)
        for value, path in paths_by_value.items():
            _publish(fs, f"{staging_path}/files/{column}={value}", path)


def write_update_files(
    records_df: DataFrame, folder: str, partition_columns: Sequence[str], order: str
) -> None:
    """Overwrite the folder with one CSV file per partition, each sorted by ``order``."""
    sorted_df = records_df.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, order
    )
    writer = create_overwrite_writer(
        sorted_df.select(*UPDATE_RECORDS_SCHEMA.names, *partition_columns)
    ).partitionBy(*partition_columns)
    writer.options(**_CSV_OPTIONS).csv(folder)


def _publish(fs: FileSystem, folder: str, path: str) -> None:
    """Move the folder's single non-empty part file to ``path``, or publish a header-only file if there is none."""
    part_files = [
        f"{folder}/{name}" for name in fs.names(folder) if name.startswith("part-")
    ]
    staged_file = next(filter(fs.size, part_files), None)
    if staged_file is None:
        fs.write_text(staged_file := f"{folder}/header", _HEADER + "\n")
    fs.publish(staged_file, path)


def mark_update_file_outdated(spark: SparkSession, path: str) -> None:
    """Rename the file, if it exists, to prevent it from being loaded."""
    fs = FileSystem(spark, path)
    if fs.exists(path):
        fs.publish(path, path + OUTDATED_SUFFIX)


def read_update_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an update file, returning ``''`` for empty string fields and failing on malformed records.

    Spark's multiline CSV reader processes each file in a single task, so this reads the lines
    in parallel instead and then reassembles any multiline records.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    if not lines_df.filter(_has_unpaired_quote()).isEmpty():
        lines_df = _merge_multiline_records(_with_line_numbers(lines_df), path)
    records_df = lines_df.filter(col("value") != _HEADER)
    parsed_df = records_df.withColumn(
        "fields", parse_csv_record(col("value"), len(UPDATE_RECORDS_SCHEMA))
    )
    parse_error = raise_error(concat(lit(f"damaged record in {path}: "), "value"))
    return parsed_df.select(
        *(
            coalesce(get("fields", index).try_cast(column.dataType), parse_error).alias(
                column.name
            )
            for index, column in enumerate(UPDATE_RECORDS_SCHEMA)
        )
    )


def _has_unpaired_quote() -> Column:
    return col("value").contains('"') & (
        regexp_count("value", lit('"')).bitwiseAND(1) == 1
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based line ``number`` without sorting the lines, by broadcasting one row per file block."""
    # Materialize the lines with their positions, since another scan could split the file differently.
    position_columns = alias_columns(
        block=col("_metadata.file_block_start"), id=monotonically_increasing_id()
    )
    indexed_df = materialize(lines_df.select("value", *position_columns))
    blocks_df = indexed_df.groupBy("block").agg(
        *alias_columns(last_id=F.max("id"), lines=count("*"))
    )
    blocks_df = with_running_totals(blocks_df, [], ["block"], last_number=col("lines"))
    line_number = col("last_number") - (col("last_id") - col("id"))
    return indexed_df.join(broadcast(blocks_df), "block").select(
        "value", line_number.alias("number")
    )


def _merge_multiline_records(lines_df: DataFrame, path: str) -> DataFrame:
    """Merge lines into one row per record. A multiline record starts and ends on lines with an unpaired quote."""
    boundaries_df = with_running_totals(
        lines_df.filter(_has_unpaired_quote()).select("number"),
        [],
        ["number"],
        edge=lit(1),
    )
    line_ranges_df = materialize(
        boundaries_df.groupBy(ceil(col("edge") / 2)).agg(
            *alias_columns(first=F.min("number"), last=F.max("number"))
        )
    )
    is_closed = (col("last") - col("first")).between(1, _MAX_LINES_PER_RECORD)
    if (
        unclosed_quote_line := line_ranges_df.filter(~is_closed)
        .agg(F.min("first"))
        .first()[0]
    ):
        raise ValueError(
            f"damaged record in {path}: the quote on line {unclosed_quote_line} is not closed"
        )

    fragments_df = line_ranges_df.select(
        "first", explode(sequence("first", "last")).alias("number")
    )
    sorted_lines = sort_array(collect_list(struct("number", "value")))["value"]
    merged_df = (
        lines_df.join(fragments_df, "number")
        .groupBy("first")
        .agg(array_join(sorted_lines, "\n").alias("value"))
    )
    return (
        lines_df.join(fragments_df, "number", "left_anti")
        .select("value")
        .union(merged_df.select("value"))
    )
