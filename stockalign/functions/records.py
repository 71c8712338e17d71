"""Serialize CSV records and parse them as strictly as the ERP does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# A field is either fully quoted, with embedded quotes doubled, or has no quotes. ``from_csv`` tolerates
# unescaped quotes, so it cannot detect the records the ERP would reject.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def to_csv_record(columns: Sequence[str]) -> Column:
    """Serialize columns as CSV, quoting only fields with a quote, comma or line break. Nulls become empty fields."""
    fields = (coalesce(col(name).cast("string"), lit("")) for name in columns)
    return concat_ws(
        ",",
        *(
            when(field.rlike(r'[",\r\n]'), _quote_field(field)).otherwise(field)
            for field in fields
        ),
    )


def _quote_field(field: Column) -> Column:
    return concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv_record(record: Column, num_fields: int) -> Column:
    """Parse a CSV record into an array of unquoted fields, or null if it is malformed or has the wrong field count."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(
        record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z"),
        transform(fields, _unquote_field),
    )
