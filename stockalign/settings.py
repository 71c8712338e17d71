"""Business parameters, with defaults that a caller or a TOML file can override."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, is_dataclass, replace
from pathlib import Path
from typing import Any, get_args, get_origin, get_type_hints

from stockalign.schemas import (
    CATEGORIZED_WMS_ROWS_SCHEMA,
    FLAGGED_ERP_LINES_SCHEMA,
    FLAG_COLUMNS,
    STOCK_KEY,
    TEXT,
)

WITH_LOT = "with_lot"
NO_LOT = "no_lot"
LOT_MODES = (WITH_LOT, NO_LOT)

# Maps each WMS quality code to its ERP stock category.
QUALITY_CATEGORIES = {
    "STD": "STOCK",
    "CAT": "NDISP",
    "QUA": "NDISP",
    "REC": "NDISP",
    "RET": "NDISP",
    "BLO": "DES",
    "DEF": "DEF",
    "DES": "DES",
}


def validate_lot_mode(lot_mode: str) -> None:
    """Raise ``ValueError`` if the lot mode is unknown."""
    if lot_mode not in LOT_MODES:
        raise ValueError(f"lot mode must be one of {LOT_MODES}, not {lot_mode!r}")


def _validate_allowed_values(
    description: str, values: Iterable[str], allowed: Iterable[str]
) -> None:
    allowed = set(allowed)
    if unknown := set(values) - allowed:
        raise ValueError(
            f"{description} must be among {sorted(allowed)}, not {sorted(unknown)}"
        )


@dataclass(frozen=True)
class Flow:
    """Configuration for matching the ERP and WMS rows of one lot mode.

    Attributes:
        lot_mode: whether the flow handles rows with or without a lot.
        match_on: the join key columns between the two systems.
        sum_wms: whether to sum WMS rows by ``match_on`` before comparing them.
        split_by: additional ERP grouping columns; each group gets its own reconciliation row.
        erp_value: the ERP column to sum per depot.
        depot_column: the ERP column that identifies the reconciled depots.
        wms_value: the WMS column to compare with those sums, reported as ``qty_wms``.
    """

    lot_mode: str
    match_on: tuple[str, ...] = STOCK_KEY
    sum_wms: bool = False
    split_by: tuple[str, ...] = ("item_type",)
    erp_value: str = "qty_erp"
    depot_column: str = "depot"
    wms_value: str = "qty_wms"

    def __post_init__(self) -> None:
        validate_lot_mode(self.lot_mode)
        if not self.match_on or not set(self.match_on) <= set(STOCK_KEY):
            raise ValueError(
                f"match_on must name one or more of {STOCK_KEY}, not {self.match_on}"
            )
        if len({*self.split_by, *STOCK_KEY}) < len(self.split_by) + len(STOCK_KEY):
            raise ValueError(
                f"split_by must name other columns than {STOCK_KEY}, each once, not {self.split_by}"
            )

    @property
    def key(self) -> tuple[str, ...]:
        """The effective join key. Includes ``lot`` in no-lot mode, where neither side has one."""
        return tuple(
            name
            for name in STOCK_KEY
            if name in self.match_on or (name == "lot" and self.lot_mode == NO_LOT)
        )


@dataclass(frozen=True)
class CategoryRule:
    """A rule that assigns a category to ERP lines by depot and location."""

    depots: tuple[str, ...]
    location: str
    category: str


@dataclass(frozen=True)
class WithdrawalRule:
    """The depots to withdraw surplus stock from, in priority order.

    A rule matches rows in its ``categories`` that have one of its ``item_types`` (any type, if
    none is listed) and all of its ``flags``. The first matching rule takes precedence.
    """

    categories: tuple[str, ...]
    depots: tuple[str, ...]
    item_types: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.depots or len(set(self.depots)) != len(self.depots):
            raise ValueError(
                f"a rule must list one or more depots, each once, not {self.depots}"
            )
        _validate_allowed_values("a rule's flags", self.flags, FLAG_COLUMNS)


@dataclass(frozen=True)
class RecordConstants:
    """Constant field values for every record in the ERP update file."""

    company: int = 100
    status: int = 2
    remark: str = "ECART"
    reason_code: str = "X01"


@dataclass(frozen=True)
class Settings:
    """All business parameters used by the library."""

    # Extraction.
    excluded_depots: tuple[str, ...] = ("300", "301", "302")
    alias_type: int = 3
    alias_qualifier: str = "WMS"
    activity: str = "ACT"
    stock_types: tuple[str, ...] = ("020", "200")

    # Preprocessing.
    order_depot: str = "150"
    flagged_depots: tuple[str, ...] = ("400",)
    quality_categories: Mapping[str, str] = field(
        default_factory=QUALITY_CATEGORIES.copy
    )
    unmapped_category: str = "UNMAPPED"
    # When category rules are disabled, an ERP line's location is used as its category.
    use_category_rules: bool = False
    unmapped_erp_category: str = "UNMAPPED_ERP"
    category_rules: tuple[CategoryRule, ...] = (
        CategoryRule(("100", "150", "400"), "STOCK", "STOCK"),
        CategoryRule(("100", "400"), "NDISP", "NDISP"),
        CategoryRule(("100", "400"), "REJET", "REJET"),
        CategoryRule(("200",), "DEF", "DEF"),
        CategoryRule(("200",), "DES", "DES"),
    )

    # Comparison.
    reconciled_depots: tuple[str, ...] = ("100", "150", "400")
    flows: tuple[Flow, ...] = (
        Flow(WITH_LOT),
        Flow(NO_LOT, ("sku", "category"), sum_wms=True),
    )
    residual_flows: tuple[Flow, ...] = (
        Flow(WITH_LOT),
        Flow(NO_LOT, ("sku", "category")),
    )

    # Regulation and export. Depot 200 is included because it holds defective goods.
    regulated_depots: tuple[str, ...] = ("100", "150", "200", "400")
    withdrawal_rules: tuple[WithdrawalRule, ...] = (
        WithdrawalRule(("STOCK", "NDISP"), ("100", "150"), item_types=("A01",)),
        WithdrawalRule(("STOCK", "NDISP"), ("400",), item_types=("A06",)),
        WithdrawalRule(("DES", "DEF"), ("200",)),
    )
    # When enabled, each key is regulated across all item types, using flag_rules instead of withdrawal_rules.
    regulate_by_flags: bool = False
    flag_rules: tuple[WithdrawalRule, ...] = (
        WithdrawalRule(
            ("STOCK", "NDISP"),
            ("400", "150", "100"),
            flags=("in_flagged_depot", "is_po_lot"),
        ),
        WithdrawalRule(
            ("STOCK", "NDISP"), ("400", "100", "150"), flags=("in_flagged_depot",)
        ),
        WithdrawalRule(("STOCK", "NDISP"), ("150", "100"), flags=("is_po_lot",)),
        WithdrawalRule(("STOCK", "NDISP"), ("100", "150")),
        WithdrawalRule(("DES", "DEF"), ("200",)),
    )
    record_constants: RecordConstants = RecordConstants()

    def __post_init__(self) -> None:
        if not self.flows or not self.residual_flows:
            raise ValueError(
                "the reconciliation and the residuals each need at least one flow"
            )
        self._check_flows()
        self._check_rules()

    def _check_flows(self) -> None:
        erp_string_columns = [
            column.name
            for column in FLAGGED_ERP_LINES_SCHEMA
            if column.dataType == TEXT
        ]
        wms_numeric_columns = [
            column.name
            for column in CATEGORIZED_WMS_ROWS_SCHEMA
            if column.dataType != TEXT
        ]
        for flow in self.flows:
            _validate_allowed_values(
                "a flow's split_by and depot_column",
                [*flow.split_by, flow.depot_column],
                erp_string_columns,
            )
            _validate_allowed_values(
                "a flow's erp_value",
                [flow.erp_value],
                set(FLAGGED_ERP_LINES_SCHEMA.names) - set(erp_string_columns),
            )
            _validate_allowed_values(
                "a flow's wms_value", [flow.wms_value], wms_numeric_columns
            )
        if any(
            flow != Flow(flow.lot_mode, flow.match_on) for flow in self.residual_flows
        ):
            raise ValueError(
                "a residual flow compares no quantities, so it takes only lot_mode and match_on"
            )
        for flows in (self.flows, self.residual_flows):
            if len({flow.lot_mode for flow in flows}) < len(flows):
                raise ValueError(
                    "two flows of one lot mode would report its rows twice"
                )

    def _check_rules(self) -> None:
        for depots in (self.reconciled_depots, self.regulated_depots):
            if len(set(depots)) < len(depots):
                raise ValueError(f"a depot is listed twice in {depots}")
        for rule in self.regulation_rules:
            _validate_allowed_values(
                "a rule's depots", rule.depots, self.regulated_depots
            )
        if any(rule.item_types for rule in self.flag_rules):
            raise ValueError(
                "flag_rules regulate all item types of a key together, so they cannot name any"
            )
        if self.unmapped_erp_category in (
            self.unmapped_category,
            *self.quality_categories.values(),
        ):
            raise ValueError(
                "unmapped_erp_category must be one that no warehouse row can have"
            )

    @property
    def regulation_rules(self) -> tuple[WithdrawalRule, ...]:
        """The active withdrawal rules."""
        return self.flag_rules if self.regulate_by_flags else self.withdrawal_rules

    @property
    def needs_flags(self) -> bool:
        """Whether regulation depends on the ERP flag columns."""
        return self.regulate_by_flags or any(
            rule.flags for rule in self.withdrawal_rules
        )

    @property
    def compares_flags(self) -> bool:
        """Whether any flow sums an ERP flag column."""
        return any(flow.erp_value in FLAG_COLUMNS for flow in self.flows)

    def reject(self, job_name: str, *unsupported_options: str) -> None:
        """Raise ``ValueError`` if any option that the job does not support is enabled."""
        if enabled_options := [
            option for option in unsupported_options if getattr(self, option)
        ]:
            raise ValueError(f"{job_name} cannot work with {enabled_options}")

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides applied, given as plain lists, mappings and scalars."""
        return replace(self, **_parse_fields(Settings, overrides))


DEFAULT_SETTINGS = Settings()


def _parse_fields(dataclass_type: type, values: Mapping[str, Any]) -> dict[str, Any]:
    field_types = get_type_hints(dataclass_type)
    if unknown := values.keys() - field_types.keys():
        raise ValueError(f"{dataclass_type.__name__} has no {sorted(unknown)}")
    return {
        name: _parse_value(name, field_types[name], value)
        for name, value in values.items()
    }


def _parse_value(name: str, field_type: Any, value: Any) -> Any:
    """Parse a value as its declared type. Codes are strings, so a numeric depot code is rejected."""
    container_type = get_origin(field_type)
    if container_type is tuple and isinstance(value, list):
        return tuple(
            _parse_value(name, get_args(field_type)[0], element) for element in value
        )
    if is_dataclass(field_type) and isinstance(value, Mapping):
        return field_type(**_parse_fields(field_type, value))
    if not isinstance(value, container_type or field_type):
        raise ValueError(f"{name} cannot take the {type(value).__name__} {value!r}")
    return value


def load_settings(*paths: str | Path, base: Settings = DEFAULT_SETTINGS) -> Settings:
    """Apply overrides from TOML files to the base settings. Later files take precedence."""
    overrides: dict[str, Any] = {}
    for path in paths:
        overrides |= tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return base.updated(overrides)
