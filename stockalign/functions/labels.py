"""Column expressions for classifying rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

from stockalign.settings import NO_LOT, WITH_LOT, CategoryRule, validate_lot_mode


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def map_quality_to_category(
    quality: Column, mapping: Mapping[str, str], default: str
) -> Column:
    """Map a warehouse quality code to its ERP stock category."""
    lookup = create_map(*(lit(text) for pair in mapping.items() for text in pair))
    return coalesce(
        try_element_at(lookup.cast("map<string,string>"), quality), lit(default)
    )


def category_from_rules(
    depot: Column, location: Column, rules: Iterable[CategoryRule], default: str | None
) -> Column:
    """Return the first matching rule's category, falling back to ``default``, or ``location`` if that is None."""
    cases = [
        (depot.isin(*rule.depots) & (location == rule.location), rule.category)
        for rule in rules
    ]
    return first_match(cases, location if default is None else default)


def in_lot_mode(mode: str) -> Column:
    """Check whether a row belongs to the given lot mode."""
    validate_lot_mode(mode)
    return col("lot").isNull() if mode == NO_LOT else col("lot").isNotNull()


def lot_mode() -> Column:
    """Derive a row's lot mode from whether ``lot`` is null."""
    return when(in_lot_mode(NO_LOT), NO_LOT).otherwise(WITH_LOT).alias("lot_mode")


def residual_reason() -> Column:
    """Return the reason code for an unmatched ERP line, based on its lot mode."""
    reason = when(in_lot_mode(NO_LOT), "NO_MATCH_NO_LOT").otherwise("NO_MATCH_WITH_LOT")
    return reason.alias("residual_reason")
