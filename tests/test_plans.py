"""Tests for physical plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stockalign import ParquetSources, Stock
from stockalign.operators.bloom import roughly_keys_of
from stockalign.operators.classify import flag_order_lots
from stockalign.operators.compare import compare
from stockalign.operators.extract import enrich_positions, item_lookup
from stockalign.operators.reconcile import reconcile, reconcile_by_key, find_residuals
from stockalign.operators.regulate import regulate
from stockalign.queries.catalog import QUERIES
from stockalign.schemas import STOCK_KEY, POSITION_KEY
from stockalign.settings import DEFAULT_SETTINGS
from tests.support import configured, executions

# Disable auto-broadcast and lower the AQE thresholds so Spark plans small tables like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame with ERP and WMS columns, where one hot key has a third of the rows."""
    skewed_key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    qty = F.hash("id").cast("decimal(18,6)")
    key_columns = dict.fromkeys(
        [*STOCK_KEY, "sku_erp", "item", "alias_sku", "loc", "quality", "item_type"],
        skewed_key,
    )
    constant_columns = {
        "depot": lit("100"),
        "alias_type": lit(3),
        "alias_qualifier": lit("WMS"),
    }
    with configured(spark, CLUSTER_LIKE_CONF):
        yield spark.range(30_000, numPartitions=8).withColumns(
            key_columns
            | constant_columns
            | dict.fromkeys(["qty", "qty_erp", "qty_wms"], qty)
        )


@pytest.mark.parametrize(
    "query",
    [
        "erp_text_standardization",
        "regulation_as_coded",
        "regulation_by_flags",
        "withdrawal_allocation",
        "ordered_wms_extract",
        "gap_pareto_classes",
        "reclassification_moves",
        "lot_typo_candidates",
        "in_flight_quantities",
        "nightly_extract_checks",
        "upload_posting",
        "gap_roll_forward",
    ],
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_unpartitioned_windows(
    spark, odd_dir, plan_of, query
):
    with configured(spark, {"spark.sql.ui.explainMode": "simple"}), executions(
        spark
    ) as sql_executions:
        final_plan = plan_of(QUERIES[query](spark, odd_dir))
    plan = "\n".join(
        [
            *(execution.physicalPlanDescription() for execution in sql_executions),
            final_plan,
        ]
    )
    assert odd_dir in plan
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert not re.search(
        r"Window .*\n.*Sort .*\n(.*QueryStage.*\n)?.*Exchange SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(Stock(ParquetSources(spark, odd_dir)).comparison, "formatted")
    for pushed_filter in (
        "EqualTo(activity,ACT)",
        "In(stock_type, [020,200])",
        "Not(In(depot",
        "EqualTo(alias_type,3)",
    ):
        assert pushed_filter in plan
    assert "site:string" not in plan


def test_top_skus_apply_partial_group_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .*Partial", plan_of(QUERIES["top_gap_skus"](spark, odd_dir))
    )


def test_comparison_and_regulation_shuffle_only_partial_aggregates(lopsided, plan_of):
    depots = DEFAULT_SETTINGS.regulated_depots
    assert plan_of(compare(lopsided, lopsided, depots)).count("Exchange") == 2
    regulation_df = regulate(
        reconcile_by_key(lopsided, lopsided, depots), DEFAULT_SETTINGS.withdrawal_rules
    )
    assert plan_of(regulation_df).count("Exchange") == 3


@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda df: enrich_positions(
                df[[*POSITION_KEY, "qty"]], item_lookup(df, df)
            ),
            id="items",
        ),
        pytest.param(
            lambda df: flag_order_lots(df, df.select(col("lot").alias("po"))),
            id="orders",
        ),
        pytest.param(
            lambda df: reconcile(
                df.drop("item_type"), df, ["100"], DEFAULT_SETTINGS.flows
            ),
            id="reconcile",
        ),
        pytest.param(
            lambda df: find_residuals(
                df, df.where("id < 99"), DEFAULT_SETTINGS.residual_flows
            ),
            id="residuals",
        ),
    ],
)
def test_aqe_splits_skewed_join_partition(lopsided, plan_of, join):
    joined_df = join(lopsided)
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_bloom_filter_prunes_large_table_without_shuffling_it(lopsided, plan_of):
    filtered_df = lopsided.transform(
        roughly_keys_of(lopsided.where("id < 100"), ["id"])
    )
    assert "Exchange hashpartitioning(id" not in plan_of(filtered_df)
    assert filtered_df.where("id < 100").count() == 100
    assert filtered_df.count() < 110
