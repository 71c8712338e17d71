"""Reconcile ERP stock with warehouse management system (WMS) stock on Spark."""

from stockalign.plans.alignment import AlignmentRun, StoredRun
from stockalign.plans.audit import RunAudit
from stockalign.plans.stock import Stock
from stockalign.session import build_session
from stockalign.settings import Settings, load_settings
from stockalign.sources.parquet import ParquetSources

__all__ = [
    "AlignmentRun",
    "ParquetSources",
    "RunAudit",
    "Settings",
    "Stock",
    "StoredRun",
    "build_session",
    "load_settings",
]
