"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockalign.queries import (
    aliases,
    alignment,
    archive,
    audit,
    data_quality,
    estimates,
    feeds,
    gaps,
    models,
    regulation,
    steps,
    streams,
    updates,
)

_MODULES = (
    alignment,
    steps,
    regulation,
    audit,
    data_quality,
    gaps,
    updates,
    feeds,
    archive,
    streams,
    aliases,
    estimates,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
