"""Helpers for building source tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock, patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from stockalign import schemas
from stockalign.queries.definitions import build_query_sql
from stockalign.sources.batch_table import BatchTable


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    def coerce_value(field, value):
        is_decimal = isinstance(field.dataType, DecimalType) and value is not None
        return Decimal(str(value)) if is_decimal else value

    records = [
        {
            field.name: coerce_value(field, value)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. Decimal columns accept plain numbers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_source_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence]
) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schemas.SOURCE_SCHEMAS[table], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to ``data_dir``. Omitted tables are written with no rows."""
    for table in schemas.SOURCE_SCHEMAS:
        append_source_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def _normalize_value(value):
    return (
        float(f"{float(value):.14g}") if isinstance(value, float | Decimal) else value
    )


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats and decimals to 14 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in schemas.SOURCE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the query's reference SQL against the source tables in ``data_dir``."""
    return run_duckdb_sql(build_query_sql(query_name), data_dir)


def split_into_batches(rows: Sequence, num_batches: int) -> list[Sequence]:
    """Split rows round-robin into ``num_batches`` batches."""
    return [rows[offset::num_batches] for offset in range(num_batches)]


@contextmanager
def configured(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_commit(table: BatchTable) -> Iterator[None]:
    """Make the table's commit fail and assert that the block raises. Writes before the commit still complete."""
    mock_commit = Mock(side_effect=RuntimeError("stopped for the test"))
    with patch.dict(vars(table), commit=mock_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def executions(spark: SparkSession) -> Iterator[list[JavaObject]]:
    """Yield a list populated on exit with the block's SQL executions, including materialized intermediate steps."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    drain_listener_bus = spark._jsc.sc().listenerBus().waitUntilEmpty

    def get_next_execution_id() -> int:
        drain_listener_bus()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    captured, start_id = [], get_next_execution_id()
    yield captured
    captured += [
        record.get()
        for record in map(
            status_store.execution, range(start_id, get_next_execution_id())
        )
        if record.isDefined()
    ]


def files_per_scan(
    spark: SparkSession, execution: JavaObject
) -> Iterator[tuple[str, int]]:
    """Yield the description and number of files read for each scan in an execution captured by ``executions``."""
    return _iter_operator_metrics(spark, execution, "Scan", "number of files read")


def count_shuffled_rows(
    spark: SparkSession, sql_executions: Iterable[JavaObject], by: str = ""
) -> int:
    """Count the rows that the captured ``executions`` wrote to shuffles whose description contains ``by``."""
    shuffles = (
        shuffle
        for execution in sql_executions
        for shuffle in _iter_operator_metrics(
            spark, execution, "Exchange", "shuffle records written"
        )
    )
    return sum(row_count for description, row_count in shuffles if by in description)


def _iter_operator_metrics(
    spark: SparkSession, execution: JavaObject, operator_prefix: str, metric_name: str
) -> Iterator[tuple[str, int]]:
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    execution_metrics = as_java(status_store.executionMetrics(execution.executionId()))
    metric_values = {
        entry.getKey(): entry.getValue() for entry in execution_metrics.entrySet()
    }
    for node in as_java(status_store.planGraph(execution.executionId()).allNodes()):
        for metric in (
            as_java(node.metrics()) if node.name().startswith(operator_prefix) else ()
        ):
            if metric.name() == metric_name:
                yield node.desc(), int(
                    metric_values.get(metric.accumulatorId(), "0").replace(",", "")
                )


def get_selected_test_params(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the module's selected tests that use the requesting fixture."""
    items = [item for item in request.session.items if item.module is request.module]
    return [
        item.callspec.params
        for item in items
        if request.fixturename in item.fixturenames
    ]
