"""Allocate each depot's withdrawal across ERP lines and convert the result to update records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, least, lit

from stockalign.functions.quantities import truncate_quantity
from stockalign.operators.ordering import with_running_totals
from stockalign.operators.relational import join_on, alias_columns
from stockalign.schemas import STOCK_KEY, WITHDRAWAL_PREFIX, require_columns
from stockalign.settings import RecordConstants

DEPOT_KEY = (*STOCK_KEY, "depot")
BATCH_KEY = ("depot", "batch_no")


def withdrawals_by_depot(
    regulation: DataFrame, keys: Sequence[str] = STOCK_KEY
) -> DataFrame:
    """Unpivot the regulation's positive withdrawals into the key columns, ``depot`` and ``amount``."""
    require_columns(regulation, keys, "the regulation")
    amount_cols = [
        col(name).alias(name.removeprefix(WITHDRAWAL_PREFIX))
        for name in regulation.columns
        if name.startswith(WITHDRAWAL_PREFIX) and name != "withdraw_total"
    ]
    if not amount_cols:
        raise ValueError(f"the regulation has no {WITHDRAWAL_PREFIX}<depot> column")
    return regulation.unpivot(list(keys), amount_cols, "depot", "amount").filter(
        col("amount") > 0
    )


def withdrawal_demands(
    regulation: DataFrame, keys: Sequence[str] = STOCK_KEY
) -> DataFrame:
    """Aggregate to one ``demand`` per key and depot so that duplicate keys cannot allocate the same stock twice."""
    return (
        withdrawals_by_depot(regulation, keys)
        .groupBy(*keys, "depot")
        .agg(F.sum("amount").alias("demand"))
    )


def allocate(
    demands: DataFrame, erp_lines: DataFrame, keys: Sequence[str] = STOCK_KEY
) -> DataFrame:
    """Return the ERP lines allocated to each demand, with ``line_rank``, ``demand`` and the quantity ``take``.

    Lines matching the demand's key and depot are consumed largest first, with ties broken by item
    number and then type. Each line covers the remaining demand, capped at its own quantity. Demand
    beyond the available stock stays unmet. Extra columns in ``demands``, such as a scenario, identify
    independent demands that are each allocated against the full stock.
    """
    qty = col("qty_erp")
    candidates = join_on(erp_lines.filter(qty > 0), demands, [*keys, "depot"])
    ranked = with_running_totals(
        candidates,
        group=[name for name in demands.columns if name != "demand"],
        order=[-qty, "sku_erp", "item_type"],
        line_rank=lit(1),
        reached=qty,
    )
    remaining_demand = col("demand") - (col("reached") - qty)
    return (
        ranked.filter(remaining_demand > 0)
        .withColumn("take", least(qty, remaining_demand))
        .drop("reached")
    )


def update_records(
    regulation: DataFrame, erp_lines: DataFrame, constants: RecordConstants
) -> DataFrame:
    """Allocate the withdrawals and build one ERP update record per allocated line."""
    return to_update_records(
        allocate(withdrawal_demands(regulation), erp_lines), constants
    )


def to_update_records(
    allocations: DataFrame, constants: RecordConstants, keep: Sequence[str] = ()
) -> DataFrame:
    """Map allocated lines to the ERP update interface schema, preceded by the ``keep`` columns.

    The interface expects whole units and treats them as withdrawals, so ``STQI`` is ``take``
    truncated to an unsigned integer; an allocation below one unit produces a zero-quantity record.
    """
    return allocations.select(
        *keep,
        *alias_columns(
            CONO=lit(constants.company),
            WHLO=col("depot"),
            ITNO=col("sku_erp"),
            WHSL=col("category"),
            BANO=coalesce("lot", lit("")),
            STQI=truncate_quantity("take"),
            STAG=lit(constants.status),
            BREM=lit(constants.remark),
            RSCD=lit(constants.reason_code),
        ),
    )


def assign_batches(records: DataFrame, batch_size: int) -> DataFrame:
    """Add ``depot``, ``record_no`` (the row number in the depot's sorted records) and ``batch_no``."""
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one record, not {batch_size}")
    numbered = with_running_totals(
        records, ["WHLO"], ["ITNO", "WHSL", "BANO", "STQI"], record_no=lit(1)
    )
    batch_no = call_function("div", col("record_no") - 1, lit(batch_size)) + 1
    return numbered.withColumns({"depot": col("WHLO"), "batch_no": batch_no})


def batch_manifest(batched_records: DataFrame) -> DataFrame:
    """Return one row per batch with control totals for validating the ERP load."""
    return batched_records.groupBy(*BATCH_KEY).agg(
        *alias_columns(
            records=count("*"),
            units=F.sum("STQI"),
            first_item=F.min("ITNO"),
            last_item=F.max("ITNO"),
        )
    )
