"""Scratch tables and checkpoints for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from stockalign.sources.files import FileSystem

# A SparkContext local property, inherited by the threads that ``run_concurrently`` starts.
_SCOPE_PROPERTY = "stockalign.scratch.scope"


def _ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for use. Only local mode may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stockalign-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or else under the application's shared directory."""
    app_dir = f"{_ensure_checkpoint_folder(spark)}/{spark.sparkContext.applicationId}"
    return f"{spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or app_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put a block's scratch tables in a new directory and delete it on exit. Use for steps that repeat indefinitely."""
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark, "scope")
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)
        FileSystem(spark, scope_dir).remove(scope_dir)


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that all downstream actions see the same rows."""
    _ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the result inherits nothing from the original query plan. Iterative algorithms
    need this because a checkpoint retains size estimates, which multiply with every self-join.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return an integer aggregate (0 if null) without running a second job."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("figure")))
    return materialized_df, observation.get["figure"] or 0


def materialize_and_check_any(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, bool]:
    """Like ``materialize``, but also return whether any row matches ``condition`` (by default, whether any exists)."""
    result_df, match_count = materialize_with_metric(
        df, count_if(lit(True) if condition is None else condition)
    )
    return result_df, match_count > 0
