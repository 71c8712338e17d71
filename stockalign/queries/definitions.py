"""Reference implementations of the queries in plain DuckDB SQL, used to verify their results in tests.

``sql/<query>.sql`` defines one query over the source tables, other queries and the views in ``sql/views``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")

_AFTER_FEEDS_VIEWS = {
    "erp_stock_rows": "SELECT * FROM merged_erp_positions",
    "wms_stock_rows": "SELECT * FROM merged_wms_balances",
}

# Queries that reuse another query's logic with some views overridden.
_VIEW_OVERRIDES = {
    "incremental_reconciliation": _AFTER_FEEDS_VIEWS,
    "stream_live_gaps": _AFTER_FEEDS_VIEWS,
    "stored_run_audit": {
        "wms_stock_rows": "SELECT * FROM wms_unit WHERE activity = 'OTH' AND stock_type IN ('020', '200')"
    },
    "residual_write_off": {
        "regulated_keys": "SELECT * FROM comparison WHERE status = 'ERP_ONLY'"
    },
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_query_sql(query_name: str, after_feeds: bool = False) -> str:
    """Build a self-contained SQL statement for a query, optionally over the stock with both change feeds applied."""
    views = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SQL_FOLDER.rglob("*.sql")
    }
    views |= _VIEW_OVERRIDES.get(query_name, {}) | (
        _AFTER_FEEDS_VIEWS if after_feeds else {}
    )
    body = views[query_name]
    ctes = ",\n".join(
        f"{name} AS (\n{views[name]}\n)"
        for name in _resolve_view_dependencies(body, views)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)" if ctes else body


def _resolve_view_dependencies(sql: str, views: Mapping[str, str]) -> list[str]:
    """Return a statement's direct and transitive view dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in views:
            dependencies += [*_resolve_view_dependencies(views[name], views), name]
    return list(dict.fromkeys(dependencies))
