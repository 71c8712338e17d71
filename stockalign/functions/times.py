"""Time arithmetic in UTC that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    col,
    date_from_unix_date,
    get,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two timestamps; negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def _period_number(timestamp: Column | str, duration: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period, such as the hour."""
    return timestamp_micros(_period_number(timestamp, duration) * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_period_number(timestamp, timedelta(days=1)).cast("int"))


def date_literal(day: date) -> Column:
    """Build a date literal. Calling ``lit`` directly fails on early dates such as the sentinel 0001-01-01."""
    return lit(day.isoformat()).cast("date")


def is_in_dates(day: str, dates: Sequence[date]) -> Column:
    """Check whether a date column is in ``dates``, using a predicate that supports partition pruning."""
    return col(day).isin(*map(date_literal, dates))


def date_array(dates: Sequence[date]) -> Column:
    """Build an array literal from the dates."""
    return array(*map(date_literal, dates)).cast("array<date>")


def index_of_date(day: str, dates: Sequence[date]) -> Column:
    """Return the zero-based index of a date in ``dates``, or -1 if it is not found."""
    return (array_position(date_array(dates), col(day)) - 1).cast("int")


def date_at_index(index: Column, dates: Sequence[date]) -> Column:
    """Return the date at a zero-based index, or null if the index is out of bounds."""
    return get(date_array(dates), index)
