"""Reports on ERP items and WMS codes linked by aliases, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockalign.operators import aliases
from stockalign.queries.common import Data, load_stock, report


def _load_alias_links(spark: SparkSession, data: Data) -> DataFrame:
    stock = load_stock(spark, data)
    return aliases.alias_links(stock.sources.read("erp_alias"), stock.settings)


@report
def alias_families(spark: SparkSession, data: Data) -> DataFrame:
    """Map each linked code to its alias family (connected component), identified by its smallest code."""
    return aliases.alias_families(_load_alias_links(spark, data))


@report
def alias_chain_resolution(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve each renumbered item to its final WMS code, or flag a cycle in its alias chain."""
    return aliases.resolve_chains(_load_alias_links(spark, data))


@report
def family_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile stock per alias family, so that multiple aliases and renumbering cause no false gaps."""
    stock = load_stock(spark, data)
    return aliases.reconcile_families(
        stock.sources.read("erp_location"),
        stock.wms_stock,
        aliases.alias_families(_load_alias_links(spark, data)),
        stock.settings.regulated_depots,
    )
