"""Allocate the ERP surplus to per-depot withdrawals. Applying the rules requires only a projection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least
from pyspark.sql.types import StructType

from stockalign import schemas
from stockalign.functions.labels import first_match
from stockalign.functions.quantities import non_negative, coalesce_zero, row_total
from stockalign.operators.reconcile import reconcile_by_key, reconcile_with_flags
from stockalign.schemas import (
    FLAG_COLUMNS,
    require_columns,
    stock_column,
    withdrawal_column,
)
from stockalign.settings import Settings, WithdrawalRule


def get_withdrawal_depots(rules: Sequence[WithdrawalRule]) -> list[str]:
    """Return the distinct depots that the rules withdraw from, in order of first appearance."""
    return list(dict.fromkeys(depot for rule in rules for depot in rule.depots))


def matches_rule(rule: WithdrawalRule) -> Column:
    """Build a predicate for the reconciliation rows that the rule applies to."""
    condition = col("category").isin(*rule.categories)
    if rule.item_types:
        condition &= col("item_type").isin(*rule.item_types)
    for flag in rule.flags:
        condition &= col(flag) == 1
    return condition


def _higher_priority_stock_columns(rule: WithdrawalRule, depot: str) -> list[str]:
    return [
        stock_column(prior_depot)
        for prior_depot in rule.depots[: rule.depots.index(depot)]
    ]


def _with_withdrawals(
    reconciliation: DataFrame,
    rules: Sequence[WithdrawalRule],
    allocate: Callable[[WithdrawalRule, str], Column],
) -> DataFrame:
    """Add each depot's withdrawal under the row's matching rule (null if not in the rule) and their total."""
    depots = get_withdrawal_depots(rules)
    required_cols = [
        *map(stock_column, depots),
        *{flag for rule in rules for flag in rule.flags},
    ]
    require_columns(reconciliation, required_cols, "the reconciliation to be regulated")
    cases = [(matches_rule(rule), rule) for rule in rules]
    withdrawals = {
        withdrawal_column(depot): first_match(
            (condition, allocate(rule, depot) if depot in rule.depots else None)
            for condition, rule in cases
        )
        for depot in depots
    }
    return reconciliation.withColumns(withdrawals).withColumn(
        "withdraw_total", row_total(withdrawals.keys())
    )


def regulate(reconciliation: DataFrame, rules: Sequence[WithdrawalRule]) -> DataFrame:
    """Add ``surplus`` and the ``withdraw_<depot>`` amounts that reduce ERP stock to the WMS level.

    The surplus is allocated to a rule's depots in priority order, capped at each depot's positive stock.
    No amount is negative, and ``withdraw_total`` never exceeds the surplus. Shortages are not adjusted.
    """

    def allocate(rule: WithdrawalRule, depot: str) -> Column:
        remaining = col("surplus") - row_total(
            map(non_negative, _higher_priority_stock_columns(rule, depot))
        )
        return non_negative(least(remaining, coalesce_zero(stock_column(depot))))

    surplus = non_negative(coalesce_zero("stock_total") - coalesce_zero("qty_wms"))
    return _with_withdrawals(
        reconciliation.withColumn("surplus", surplus), rules, allocate
    )


def build_regulation_input(
    wms_rows: DataFrame,
    erp_lines: DataFrame,
    settings: Settings,
    in_place: bool = False,
) -> DataFrame:
    """Build the per-key reconciliation with every column that the active rules need.

    ``erp_lines`` must include the flag columns if the rules use flags.
    """
    depots = settings.regulated_depots
    if settings.needs_flags:
        return reconcile_with_flags(
            wms_rows, erp_lines, depots, _regulation_split_columns(settings), in_place
        )
    return reconcile_by_key(wms_rows, erp_lines, depots, in_place)


def regulate_stock(
    wms_rows: DataFrame,
    erp_lines: DataFrame,
    settings: Settings,
    in_place: bool = False,
) -> DataFrame:
    """Reconcile the stock and apply the regulation rules configured in ``settings``."""
    return regulate(
        build_regulation_input(wms_rows, erp_lines, settings, in_place),
        settings.regulation_rules,
    )


def regulation_schema(settings: Settings) -> StructType:
    """Return the output schema of ``regulate_stock``."""
    dimension_cols = [
        *_regulation_split_columns(settings),
        *(FLAG_COLUMNS if settings.needs_flags else ()),
    ]
    return schemas.regulation(
        settings.regulated_depots,
        get_withdrawal_depots(settings.regulation_rules),
        dimension_cols,
    )


def _regulation_split_columns(settings: Settings) -> tuple[str, ...]:
    return () if settings.regulate_by_flags else ("item_type",)


def regulate_legacy(
    reconciliation: DataFrame, rules: Sequence[WithdrawalRule]
) -> DataFrame:
    """Compute withdrawals with the legacy formula, only for comparison with earlier results.

    The formula treats the signed gap as the surplus, so it withdraws on an ERP shortage and returns
    negative amounts on a surplus. The last of several depots gets the remainder regardless of its stock.
    """

    def allocate(rule: WithdrawalRule, depot: str) -> Column:
        prior_stock_cols = _higher_priority_stock_columns(rule, depot)
        remaining = coalesce_zero("gap")
        for stock_col in prior_stock_cols:
            remaining = non_negative(remaining - coalesce_zero(stock_col))
        is_uncapped = prior_stock_cols and depot == rule.depots[-1]
        return (
            remaining
            if is_uncapped
            else least(remaining, coalesce_zero(stock_column(depot)))
        )

    return _with_withdrawals(reconciliation, rules, allocate)


def with_balance_after(regulation: DataFrame) -> DataFrame:
    """Add ``stock_after`` and ``gap_after``, the balances after the exact withdrawals are posted."""
    stock_after = col("stock_total") - col("withdraw_total")
    return regulation.withColumns(
        {"stock_after": stock_after, "gap_after": col("qty_wms") - stock_after}
    )
