"""Data quality and residual screening jobs that run before or between full runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockalign import schemas
from stockalign.operators import bloom, data_quality
from stockalign.operators.extract import filter_on_hand
from stockalign.operators.reconcile import to_residuals
from stockalign.schemas import BOOKED_QUANTITY, STOCK_KEY, LONG, TEXT, columns
from stockalign.session import run_concurrently
from stockalign.settings import DEFAULT_SETTINGS, Settings
from stockalign.sources.parquet import ParquetTable, Sources

_QUARANTINE_SCHEMA = columns(
    "source", "code", "place", "grade", "lot", qty=BOOKED_QUANTITY, reason=TEXT
)
_STOCK_TABLES = {"erp": "erp_location", "wms": "wms_unit"}


class StockQuarantine:
    """Validates ERP and WMS stock rows and splits them into accepted and quarantine tables."""

    def __init__(
        self, sources: Sources, base_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.sources = sources
        self.settings = settings
        self.quarantine = ParquetTable(
            sources.spark, f"{base_dir}/stock_quarantine", _QUARANTINE_SCHEMA
        )
        self.accepted = {
            source: ParquetTable(
                sources.spark,
                f"{base_dir}/accepted/{table}.parquet",
                schemas.SOURCE_SCHEMAS[table],
            )
            for source, table in _STOCK_TABLES.items()
        }

    def run(self) -> None:
        """Write every checked row to exactly one table. Accepted rows are written unchanged."""
        read_source = self.sources.read
        checked_dfs = {
            "erp": data_quality.check_erp_rows(
                read_source("erp_location"), read_source("erp_item")
            ),
            "wms": data_quality.check_wms_rows(
                filter_on_hand(read_source("wms_unit"), self.settings)
            ),
        }
        is_valid = col("reason").isNull()
        run_concurrently(
            self.sources.spark,
            partial(self.quarantine.write, data_quality.get_invalid_rows(checked_dfs)),
            *(
                partial(self.accepted[source].write, df.filter(is_valid))
                for source, df in checked_dfs.items()
            ),
        )


class ResidualBloomFilter:
    """A stored Bloom filter of WMS keys, used to find residuals without reading the WMS table."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = columns(word=LONG, bits=LONG, word_count=LONG)
        self.summary = ParquetTable(spark, f"{base_dir}/wms_key_summary", schema)

    def summarize(self, wms_df: DataFrame) -> None:
        """Build and write a Bloom filter of the WMS keys. The keys cannot be recovered from it."""
        word_count = bloom.estimate_word_count(wms_df, STOCK_KEY)
        self.summary.write(
            bloom.build(wms_df, STOCK_KEY, word_count).withColumn(
                "word_count", lit(word_count)
            )
        )

    def screen(self, erp_df: DataFrame) -> DataFrame:
        """Return ERP lines that are definitely residual. False positives hide about 0.2% of residual keys."""
        bloom_df = self.summary.read()
        first_row = bloom_df.first()
        if first_row is None:
            return to_residuals(erp_df)
        return to_residuals(
            bloom.filter_definitely_absent(
                erp_df, STOCK_KEY, bloom_df, first_row["word_count"]
            )
        )
