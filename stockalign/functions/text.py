"""Normalize the codes that the ERP and WMS store as loosely typed strings."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    regexp_replace,
    substring,
    translate,
    when,
)
from pyspark.sql.utils import get_active_spark_context

# Unicode whitespace, plus the separators U+001C to U+001F that barcode scanners emit.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The string representation of a null code, and the placeholders treated as missing values.
NULL_TEXT = "None"
PLACEHOLDERS = ("", "None", "nan", "NaN", "N/A")


def _cache_expression(build: Callable[[str], Column]) -> Callable[[str], Column]:
    """Memoize an expression builder by Spark context and column name.

    Nearly every plan cleans the same columns, and each expression takes dozens of calls to the JVM.
    """
    cached_build = lru_cache(lambda context, column: build(column))
    return wraps(build)(lambda column: cached_build(get_active_spark_context(), column))


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check whether the text starts and ends with a visible ASCII character.

    Nearly all codes do, and this check is several times faster than trimming a set of characters.
    """
    return text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, preserving nulls."""
    return when(_has_visible_ascii_ends(text), text).otherwise(
        btrim(text, lit(WHITESPACE))
    )


@_cache_expression
def clean_text(column: str) -> Column:
    """Trim a code and replace null with ``NULL_TEXT``, so it is safe to use as a grouping or join key."""
    return coalesce(strip(col(column).cast("string")), lit(NULL_TEXT))


@_cache_expression
def clean_optional(column: str) -> Column:
    """Trim a code and replace placeholders with null. Matching is case-sensitive: ``n/a`` is a valid code."""
    text = col(column).cast("string")
    trimmed = btrim(text, lit(WHITESPACE))
    return (
        when(text.isin(*PLACEHOLDERS), None)
        .when(_has_visible_ascii_ends(text), text)
        .when(~trimmed.isin(*PLACEHOLDERS), trimmed)
    )


def is_missing(column: str) -> Column:
    """Check whether a value is null or a placeholder, ignoring surrounding whitespace."""
    return clean_text(column).isin(*PLACEHOLDERS)


def resolve_sku(alias_col: str, item_col: str) -> Column:
    """Resolve an item's warehouse SKU from its alias, falling back to its ERP item number."""
    return coalesce(clean_optional(alias_col), clean_text(item_col))


def skeleton(code: Column | str) -> Column:
    """Normalize a code to uppercase ASCII letters and digits, replacing the letter O with zero."""
    alphanumeric = regexp_replace(code, "[^A-Za-z0-9]+", "")
    return translate(
        alphanumeric, ascii_lowercase + "O", (ascii_uppercase + "O").replace("O", "0")
    )
