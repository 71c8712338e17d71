"""Schema definitions for the source tables and a run's output tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Quantities are decimals so that sums do not depend on the order in which partitions are aggregated.
BOOKED_QUANTITY = DecimalType(18, 6)
QUANTITY = DecimalType(38, 6)

# The ERP-WMS join key, the key of an ERP stock position, and the key of a WMS holding.
STOCK_KEY = ("sku", "lot", "category")
POSITION_KEY = ("item", "depot", "loc", "lot")
HOLDING_KEY = ("site", "sku", "quality", "lot")

FLAG_COLUMNS = ("in_flagged_depot", "is_po_lot")
WITHDRAWAL_PREFIX = "withdraw_"


def columns(*texts: str, **typed_columns: DataType) -> StructType:
    """Build a schema of nullable columns: the string columns in ``texts``, then the explicitly typed columns."""
    column_types = dict.fromkeys(texts, TEXT) | typed_columns
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def extend_schema(schema: StructType, **typed_columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *columns(**typed_columns)])


SOURCE_SCHEMAS = {
    "erp_location": columns(*POSITION_KEY, qty=BOOKED_QUANTITY),
    "erp_alias": columns("item", alias_type=INT, alias_qualifier=TEXT, alias_sku=TEXT),
    "erp_item": columns("item", "item_type"),
    "erp_po": columns("depot", "po"),
    "wms_unit": columns(
        "activity", "site", "stock_type", "sku", "quality", "lot", qty=BOOKED_QUANTITY
    ),
    "erp_snapshot": columns(
        snapshot_date=DATE,
        item=TEXT,
        item_type=TEXT,
        depot=TEXT,
        loc=TEXT,
        lot=TEXT,
        qty=TEXT,
        alias_sku=TEXT,
    ),
    "wms_snapshot": columns(
        snapshot_date=DATE, sku=TEXT, quality=TEXT, qty=TEXT, lot=TEXT
    ),
    "wms_movement": columns(
        movement_id=LONG,
        moved_at=TIMESTAMP,
        logged_at=TIMESTAMP,
        activity=TEXT,
        site=TEXT,
        stock_type=TEXT,
        sku=TEXT,
        quality=TEXT,
        lot=TEXT,
        qty=BOOKED_QUANTITY,
    ),
    "erp_change": columns(
        change_id=LONG,
        changed_at=TIMESTAMP,
        op=TEXT,
        item=TEXT,
        depot=TEXT,
        loc=TEXT,
        lot=TEXT,
        qty=BOOKED_QUANTITY,
        movement_id=LONG,
    ),
    "erp_upload": columns(
        line_id=LONG, file_name=TEXT, uploaded_at=TIMESTAMP, raw_line=TEXT
    ),
}

ERP_LINES_SCHEMA = columns(
    "sku", "sku_erp", "lot", "depot", "category", "item_type", qty_erp=QUANTITY
)
FLAGGED_ERP_LINES_SCHEMA = extend_schema(
    ERP_LINES_SCHEMA, in_flagged_depot=INT, is_po_lot=INT
)
WMS_ROWS_SCHEMA = columns("sku", "lot", "quality", qty_wms=QUANTITY)
CATEGORIZED_WMS_ROWS_SCHEMA = extend_schema(WMS_ROWS_SCHEMA, category=TEXT)
RESIDUALS_SCHEMA = columns(
    "sku_erp", "sku", "lot", "depot", "category", qty_erp=QUANTITY, residual_reason=TEXT
)

# The ERP's update interface: company, depot, item, location, lot, units, status, remark, reason code.
UPDATE_RECORDS_SCHEMA = columns(
    CONO=INT,
    WHLO=TEXT,
    ITNO=TEXT,
    WHSL=TEXT,
    BANO=TEXT,
    STQI=LONG,
    STAG=INT,
    BREM=TEXT,
    RSCD=TEXT,
)


def stock_column(depot: str) -> str:
    """Return the column name for a depot's ERP stock."""
    return f"stock_{depot}"


def withdrawal_column(depot: str) -> str:
    """Return the column name for a depot's withdrawal quantity."""
    return f"{WITHDRAWAL_PREFIX}{depot}"


def _comparison_quantity_fields(depots: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(
        ["qty_wms", *map(stock_column, depots), "stock_total", "gap"], QUANTITY
    )


def reconciliation(depots: Iterable[str], group_by: Iterable[str] = ()) -> StructType:
    """Build the reconciliation schema for ``depots``, including any extra grouping columns in ``group_by``."""
    return columns(
        "sku",
        "lot",
        "quality",
        "item_type",
        "category",
        *group_by,
        **_comparison_quantity_fields(depots),
    )


def regulation(
    depots: Iterable[str], withdrawal_depots: Iterable[str], rule_columns: Iterable[str]
) -> StructType:
    """The schema of the regulation that compares ``depots`` and withdraws from ``giving_depots``.

    ``traits`` are the columns of the ERP lines that its rules go by.
    """
    qty_cols = ["surplus", *map(withdrawal_column, withdrawal_depots), "withdraw_total"]
    rule_types = {
        name: FLAGGED_ERP_LINES_SCHEMA[name].dataType for name in rule_columns
    }
    return columns(
        *STOCK_KEY,
        **rule_types,
        **_comparison_quantity_fields(depots),
        **dict.fromkeys(qty_cols, QUANTITY),
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise ``ValueError`` if any required column is missing. Matching is case-insensitive, as in Spark."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"{description} lacks the required columns {missing_columns}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema's names, order and types exactly."""
    casts = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return df.selectExpr(*casts)
