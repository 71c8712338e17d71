"""What-if analyses of the regulation: other arithmetic, other priorities and repeated application."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    when,
)

from stockalign.functions.labels import first_match
from stockalign.functions.quantities import coalesce_zero, total, truncate_quantity
from stockalign.operators.allocate import DEPOT_KEY, allocate, withdrawal_demands
from stockalign.operators.compare import ERP_ONLY
from stockalign.operators.reconcile import (
    filter_by_depots,
    pivot_depots,
    sum_wms,
    with_gap,
)
from stockalign.operators.regulate import get_withdrawal_depots, matches_rule, regulate
from stockalign.operators.relational import (
    join_on,
    create_literal_df,
    semi_join,
    alias_columns,
    union_all,
)
from stockalign.schemas import STOCK_KEY
from stockalign.scratch import (
    checkpoint_eagerly,
    materialize,
    materialize_and_check_any,
)
from stockalign.settings import WithdrawalRule


def _union_scenario_demands(regulations: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        withdrawal_demands(regulation).withColumn("scenario", lit(name))
        for name, regulation in regulations.items()
    )


def compare_with_legacy(
    legacy: DataFrame, documented: DataFrame, erp_lines: DataFrame
) -> DataFrame:
    """Return the units exported by each regulation and the unmet legacy demand, per key and depot."""
    demands = checkpoint_eagerly(
        _union_scenario_demands({"legacy": legacy, "documented": documented})
    )
    allocations = allocate(demands, erp_lines).select(*DEPOT_KEY, "scenario", "take")
    is_legacy = col("scenario") == "legacy"
    aggregations = alias_columns(
        legacy_demand=total("demand", is_legacy),
        legacy_units=total(truncate_quantity("take"), is_legacy),
        legacy_unmet=total("demand", is_legacy) - total("take", is_legacy),
        documented_units=total(truncate_quantity("take"), ~is_legacy),
    )
    return union_all([demands, allocations]).groupBy(*DEPOT_KEY).agg(*aggregations)


def prioritize_depot(
    rules: Sequence[WithdrawalRule], depot: str
) -> tuple[WithdrawalRule, ...]:
    """Return the rules with ``depot`` moved to first priority in each rule that lists it."""
    return tuple(
        replace(
            rule,
            depots=tuple(
                sorted(rule.depots, key=lambda rule_depot: rule_depot != depot)
            ),
        )
        for rule in rules
    )


def compare_rule_sets(
    reconciliation: DataFrame,
    erp_lines: DataFrame,
    scenarios: Mapping[str, Sequence[WithdrawalRule]],
) -> DataFrame:
    """Aggregate withdrawals per depot for each named rule set, with zeros for depots that have none."""
    demands = _union_scenario_demands(
        {name: regulate(reconciliation, rules) for name, rules in scenarios.items()}
    )
    depots = get_withdrawal_depots(
        [rule for rules in scenarios.values() for rule in rules]
    )
    scenario_depots = create_literal_df(
        erp_lines.sparkSession, ["scenario", "depot"], product(scenarios, depots)
    )
    aggregations = alias_columns(
        key_count=count_if(col("line_rank") == 1),
        line_count=count("take"),
        qty=total("take"),
        units=total(truncate_quantity("take")),
    )
    return (
        union_all([allocate(demands, erp_lines), scenario_depots])
        .groupBy("scenario", "depot")
        .agg(*aggregations)
    )


def compute_surplus_breakdown(
    comparison: DataFrame,
    regulation: DataFrame,
    erp_lines: DataFrame,
    rules: Sequence[WithdrawalRule],
) -> DataFrame:
    """Break each key's surplus down into six components that sum to it.

    ``exported`` is written to the update file. The rest is not withdrawn because the key is missing from
    the WMS (``not_in_wms``), each item type is compared with the total WMS stock (``type_split``), no
    rule matches (``no_rule``), the rule's depots have insufficient stock (``depot_short``), or
    fractional units are truncated (``truncated``).
    """
    has_rule = first_match(((matches_rule(rule), True) for rule in rules), False)
    surplus = col("surplus")
    comparison_surplus = comparison.filter(col("gap") < 0).select(
        *STOCK_KEY,
        *alias_columns(
            surplus=-col("gap"), not_in_wms=when(col("status") == ERP_ONLY, -col("gap"))
        ),
    )
    regulation_surplus = regulation.filter(surplus > 0).select(
        *STOCK_KEY,
        *alias_columns(
            seen=surplus,
            no_rule=when(~has_rule, surplus),
            depot_short=when(has_rule, surplus - col("withdraw_total")),
        ),
    )
    allocations = allocate(withdrawal_demands(regulation), erp_lines).select(
        *STOCK_KEY, "take"
    )
    components = alias_columns(
        surplus=total("surplus"),
        not_in_wms=total("not_in_wms"),
        type_split=total("surplus") - total("not_in_wms") - total("seen"),
        no_rule=total("no_rule"),
        depot_short=total("depot_short"),
        truncated=total(col("take") - truncate_quantity("take")),
        exported=total(floor("take")),
    )
    return (
        union_all([comparison_surplus, regulation_surplus, allocations])
        .groupBy(*STOCK_KEY)
        .agg(*components)
        .filter(surplus > 0)
    )


def regulate_until_converged(
    wms_rows: DataFrame,
    erp_lines: DataFrame,
    depots: Sequence[str],
    rules: Sequence[WithdrawalRule],
    max_iterations: int = 5,
) -> DataFrame:
    """Regulate and apply the withdrawals repeatedly, until nothing is removed or ``max_iterations`` is reached.

    For each key with withdrawals, returns the number of ``rounds`` that removed units, and the units
    removed in the first round and in total. A key with no withdrawal in one iteration has converged, so
    each iteration only processes the keys changed by the previous one.
    """
    if max_iterations < 1:
        raise ValueError(f"the limit must be at least 1, not {max_iterations}")
    erp_with_wms = join_on(
        filter_by_depots(erp_lines, depots), sum_wms(wms_rows), STOCK_KEY
    )
    active_lines = materialize(
        erp_with_wms.withColumn("line_id", monotonically_increasing_id())
    )
    withdrawals = []
    for iteration in range(1, max_iterations + 1):
        reconciliation = with_gap(
            pivot_depots(active_lines, depots, [*STOCK_KEY, "item_type", "qty_wms"]),
            depots,
        )
        allocations = allocate(
            withdrawal_demands(regulate(reconciliation, rules)), active_lines
        ).filter(col("take") >= 1)
        removed, any_removed = materialize_and_check_any(
            allocations.select(
                *STOCK_KEY, "line_id", truncate_quantity("take").alias("units")
            )
        )
        withdrawals.append(removed.withColumn("repetition", lit(iteration)))
        if not any_removed or iteration == max_iterations:
            break
        affected_lines = semi_join(active_lines, removed, STOCK_KEY).join(
            removed.select("line_id", "units"), "line_id", "left"
        )
        active_lines = materialize(
            affected_lines.withColumn(
                "qty_erp", col("qty_erp") - coalesce_zero("units")
            ).drop("units")
        )

    aggregations = alias_columns(
        rounds=F.max("repetition"),
        first_units=total("units", col("repetition") == 1),
        total_units=total("units"),
    )
    return union_all(withdrawals).groupBy(*STOCK_KEY).agg(*aggregations)
