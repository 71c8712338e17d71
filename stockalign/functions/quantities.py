"""Exact arithmetic on stock quantities, treating null amounts as zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, regexp_substr, when

from stockalign.functions.text import strip
from stockalign.schemas import BOOKED_QUANTITY

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _as_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def parse_quantity(column: str) -> Column:
    """Parse an ASCII decimal, rounded to six places; return null if it is invalid or its magnitude is >= 1e12.

    The magnitude is checked as a double first, because the decimal cast would try to expand an
    extreme exponent such as that of ``1e-999999999``.
    """
    number = regexp_substr(strip(col(column).cast("string")), lit(_DECIMAL_NUMBER))
    magnitude = F.abs(number.try_cast("double"))
    return when(magnitude < 1e-7, 0).when(
        magnitude < 1e13, number.try_cast(BOOKED_QUANTITY)
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def non_negative(amount: Column | str) -> Column:
    """Replace a negative or null amount with zero."""
    return greatest(amount, lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching the optional ``where`` filter, returning zero instead of null."""
    return coalesce_zero(
        F.sum(amount if where is None else when(where, _as_column(amount)))
    )


def row_total(amounts: Iterable[Column | str]) -> Column:
    """Sum the columns row-wise, treating nulls as zero."""
    terms = [coalesce_zero(amount) for amount in amounts]
    return reduce(operator.add, terms) if terms else lit(0)


def truncate_quantity(amount: Column | str) -> Column:
    """Truncate the amount to an integer."""
    return _as_column(amount).cast("long")
