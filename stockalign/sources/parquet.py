"""Parquet source and result tables, always read with an explicit schema."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stockalign import schemas
from stockalign.sources.files import SUCCESS_MARKER, FileSystem

_OUTDATED_MARKER = "_OUTDATED"
_BUCKET_COUNT = "_buckets"

# Tables mostly hold codes, which zstd compresses much better than Spark's default codec.
COMPRESSION = "zstd"


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing, partially written or outdated."""


class Sources(Protocol):
    """Interface for reading the source tables defined in ``schemas.SOURCE_SCHEMAS``."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read a source table with its declared schema."""


@dataclass(frozen=True)
class ParquetSources:
    """A reader for a folder with one ``<table>.parquet`` file or directory per source table."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a source table. Raise on missing columns, which Spark would otherwise fill with nulls."""
        schema = schemas.SOURCE_SCHEMAS[table]
        path = f"{self.folder}/{table}.parquet"
        schemas.require_columns(
            self.spark.read.parquet(path), schema.names, f"source table {table}"
        )
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def read_stream(self, table: str, max_bytes_per_batch: int) -> DataFrame:
        """Read a source table as a stream of incoming files."""
        path = f"{self.folder}/{table}.parquet"
        if FileSystem(self.spark, path).is_file(path):
            # The file source accepts a directory or a glob pattern, but not a single file path.
            path = f"{self.folder}/{{{table}}}.parquet"
        # By default Spark would skip a file that arrives with a modification time of over a week ago.
        options = {"maxBytesPerTrigger": max_bytes_per_batch, "maxFileAge": "36500d"}
        return (
            self.spark.readStream.schema(schemas.SOURCE_SCHEMAS[table])
            .options(**options)
            .parquet(path)
        )


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fully overwrites its target and adds a success marker, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


@dataclass(frozen=True)
class ParquetTable:
    """A result table that is fully overwritten on every write."""

    spark: SparkSession
    path: str
    schema: StructType
    written_by: str = "the step that writes it"

    def write(self, df: DataFrame, num_buckets: int | None = None) -> None:
        """Overwrite the table with the given rows.

        If ``num_buckets`` is set, bucket by ``STOCK_KEY`` so that readers can group by it without a shuffle.
        """
        df = schemas.conform_to_schema(df, self.schema)
        if num_buckets is None:
            create_overwrite_writer(df).parquet(self.path, compression=COMPRESSION)
            return
        writer = create_overwrite_writer(
            df.repartition(num_buckets, *schemas.STOCK_KEY)
        ).bucketBy(num_buckets, *schemas.STOCK_KEY)
        with self._catalog_name() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=self._location(), compression=COMPRESSION
            )
        FileSystem(self.spark, self.path).replace_text(
            f"{self.path}/{_BUCKET_COUNT}", str(num_buckets)
        )

    def read(self) -> DataFrame:
        """Read the table. Raise ``MissingTableError`` if it is missing, incomplete or outdated."""
        if not self.is_current():
            state = "outdated" if self.is_complete() else "missing or incomplete"
            raise MissingTableError(f"{self.path} is {state}; run {self.written_by}")
        if not self._has_marker(_BUCKET_COUNT):
            return self.spark.read.schema(self.schema).parquet(self.path)
        num_buckets = int(
            FileSystem(self.spark, self.path).read_bytes(f"{self.path}/{_BUCKET_COUNT}")
        )
        escaped_location = self._location().replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(schemas.STOCK_KEY)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_location}'"
            )
            return self.spark.table(table_name)

    def check_columns(self) -> None:
        """Raise ``ValueError`` if the files lack a declared column, which Spark would otherwise fill with nulls."""
        stored_df = self.spark.read.parquet(self.path)
        schemas.require_columns(
            stored_df,
            self.schema.names,
            f"{self.path} was stored under other settings and",
        )

    def is_complete(self) -> bool:
        """Return whether the last write completed successfully."""
        return self._has_marker(SUCCESS_MARKER)

    def is_current(self) -> bool:
        """Return whether the table is complete and not marked outdated."""
        return self.is_complete() and not self._has_marker(_OUTDATED_MARKER)

    def mark_outdated(self) -> None:
        """Mark the table as outdated. Reads fail until the next write clears the marker."""
        if self.is_complete():
            FileSystem(self.spark, self.path).write_text(
                f"{self.path}/{_OUTDATED_MARKER}", ""
            )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires the catalog. Drop the table on exit, keeping its files."""
        table_name = f"stockalign_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _location(self) -> str:
        # The catalog would resolve a relative path against the Spark warehouse directory.
        return FileSystem(self.spark, self.path).qualified(self.path)

    def _has_marker(self, marker: str) -> bool:
        return FileSystem(self.spark, self.path).exists(f"{self.path}/{marker}")
