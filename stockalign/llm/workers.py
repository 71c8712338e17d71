"""Helpers for running this package's NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import stockalign
from stockalign.scratch import new_scratch_path
from stockalign.sources.files import FileSystem

# Spark's default batch of 10,000 rows suits short rows. Full documents take several times their size in worker memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(stockalign.__file__).parent
    # A package imported from an archive came through spark-submit, which already distributes it.
    if spark.sparkContext not in _prepared_contexts and package_dir.is_dir():
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        FileSystem(spark, path).write_bytes(path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(path)
        _prepared_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that calls ``function`` with one Arrow array per argument."""
    prepare_workers(spark)
    return arrow_udf(lambda first, *rest: function(first, *rest), result_type)


def row_udf(
    spark: SparkSession, function: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``function`` on each row's Python values, transferring data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return batch_udf(spark, map_rows, result_type)


def read_tokenizer(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from any Spark file system, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None:
        return Path(os.environ["TOKENIZER_DIR"], default_name).read_bytes()
    return FileSystem(spark, path).read_bytes(path)
