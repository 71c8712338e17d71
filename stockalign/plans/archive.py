"""Jobs over the archived nightly extracts: the nightly comparison backfill and the ERP stock history."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockalign.functions.times import date_literal
from stockalign.operators import nightly
from stockalign.operators.compare import COMPARISON_SCHEMA
from stockalign.operators.nightly import HISTORY_POSITION_KEY
from stockalign.schemas import BOOLEAN, DATE, QUANTITY, columns, conform_to_schema
from stockalign.session import run_concurrently
from stockalign.settings import DEFAULT_SETTINGS, Settings
from stockalign.sources.batch_table import BatchTable
from stockalign.sources.files import SUCCESS_MARKER, FileSystem
from stockalign.sources.parquet import Sources

logger = logging.getLogger(__name__)

_NIGHTLY_COMPARISON_SCHEMA = StructType(
    [*columns(snapshot_date=DATE), *COMPARISON_SCHEMA]
)
_HISTORY_SCHEMA = columns(
    *HISTORY_POSITION_KEY,
    valid_from=DATE,
    valid_to=DATE,
    qty_erp=QUANTITY,
    is_open=BOOLEAN,
)


class Archive:
    """Archived ERP and WMS extracts. A "night" is a snapshot date for which both extracts exist."""

    def __init__(self, sources: Sources, settings: Settings = DEFAULT_SETTINGS) -> None:
        self.spark = sources.spark
        self.settings = settings
        self.erp = sources.read("erp_snapshot")
        self.wms = sources.read("wms_snapshot")

    @property
    def nights(self) -> list[date]:
        """Sorted snapshot dates that have both extracts."""
        return sorted(set.intersection(*self._dates))

    @property
    def incomplete_dates(self) -> list[date]:
        """Sorted snapshot dates that have only one extract."""
        return sorted(set.symmetric_difference(*self._dates))

    def compare(self, nights: Sequence[date] | None = None) -> DataFrame:
        """Return the two-way comparison for the given nights, or for all nights by default."""
        return nightly.compare_nights(
            self.erp, self.wms, self.nights if nights is None else nights, self.settings
        )

    def check(self) -> DataFrame:
        """Return the size and ``status`` of each extract, per source system and date."""
        return nightly.check_extracts({"erp": self.erp, "wms": self.wms})

    @cached_property
    def _dates(self) -> list[set[date]]:
        return run_concurrently(
            self.spark,
            lambda: set(nightly.get_archive_dates(self.erp)),
            lambda: set(nightly.get_archive_dates(self.wms)),
        )


@dataclass(frozen=True)
class BackfillReport:
    """Backfill result: the nights written and the dates skipped because an extract was missing."""

    written: list[date]
    skipped: list[date]


class Backfill:
    """Writes the comparison for every archived night to a table partitioned by snapshot date."""

    def __init__(self, archive: Archive, base_dir: str) -> None:
        self.archive = archive
        self.path = f"{base_dir}/nightly_comparison"
        self._files = FileSystem(archive.spark, self.path)

    def stored_nights(self) -> list[date]:
        """Return the nights whose partitions have a success marker."""
        nights = map(
            date.fromisoformat, self._files.partitions(self.path, "snapshot_date")
        )
        return [night for night in nights if self._files.exists(self._marker(night))]

    def run(self, nights_per_commit: int = 31) -> BackfillReport:
        """Backfill the missing nights. An interruption loses at most one commit's work."""
        missing_nights = sorted(set(self.archive.nights) - set(self.stored_nights()))
        # Always write at least once, so that an empty archive still produces an empty table.
        for offset in range(0, max(len(missing_nights), 1), nights_per_commit):
            self.rerun(missing_nights[offset : offset + nights_per_commit])
        skipped_dates = self.archive.incomplete_dates
        if skipped_dates:
            logger.warning(
                "skipped for lack of one extract: %s",
                ", ".join(map(str, skipped_dates)),
            )
        return BackfillReport(missing_nights, skipped_dates)

    def rerun(self, nights: Sequence[date]) -> None:
        """Recompute the given nights and overwrite only their partitions."""
        unavailable_nights = sorted(set(nights) - set(self.archive.nights))
        if unavailable_nights:
            raise ValueError(
                f"not both extracts are archived for {', '.join(map(str, unavailable_nights))}"
            )
        comparison_df = conform_to_schema(
            self.archive.compare(nights), _NIGHTLY_COMPARISON_SCHEMA
        ).hint("rebalance", "snapshot_date")
        writer = comparison_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("snapshot_date").parquet(self.path)
        # Object stores commit a partition file by file, so only a marker shows that it is complete.
        for night in nights:
            self._files.write_text(self._marker(night), "")

    def read(self) -> DataFrame:
        """Read the nightly comparison table."""
        stored_df = self.archive.spark.read.schema(_NIGHTLY_COMPARISON_SCHEMA).parquet(
            self.path
        )
        return stored_df.select(*_NIGHTLY_COMPARISON_SCHEMA.names)

    def _marker(self, night: date) -> str:
        return f"{self.path}/snapshot_date={night}/{SUCCESS_MARKER}"


class StockHistory:
    """SCD Type 2 history of ERP stock, with one row per period in which a position was unchanged.

    The table is partitioned by ``is_open``, so merging a new date does not scan closed periods.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        key_cols = [*HISTORY_POSITION_KEY, "valid_from"]
        self.table = BatchTable(
            spark,
            f"{base_dir}/erp_stock_history",
            _HISTORY_SCHEMA,
            key=key_cols,
            partition_by=["is_open"],
        )
        self._files = FileSystem(spark, self.table.path)

    def merged_dates(self) -> list[date]:
        """Return the snapshot dates already merged into the history, in order."""
        batch_id = self.table.last_batch()
        content = (
            b""
            if batch_id is None
            else self._files.read_bytes(self._dates_file(batch_id))
        )
        return list(map(date.fromisoformat, content.decode().split()))

    def create(self, erp_archive_df: DataFrame, dates: Sequence[date]) -> None:
        """Build the initial history from the given snapshot dates in one pass, unless it already exists."""
        if dates and not self.merged_dates():
            self._commit(
                dates,
                nightly.build_stock_history(
                    nightly.aggregate_nightly_positions(erp_archive_df, dates), dates
                ),
            )

    def merge(self, erp_archive_df: DataFrame, *dates: date) -> None:
        """Merge snapshots into the history by closing and opening periods. Already merged dates are skipped.

        A late-arriving snapshot rolls the history back to before its date and replays all later dates.
        """
        merged_dates = self.merged_dates()
        new_dates = set(dates) - set(merged_dates)
        replay_dates = {
            day for day in merged_dates if new_dates and day > min(new_dates)
        }
        if replay_dates:
            if missing_dates := sorted(
                replay_dates - set(nightly.get_archive_dates(erp_archive_df))
            ):
                raise ValueError(
                    f"{min(new_dates)} is late, and the archive no longer has {', '.join(map(str, missing_dates))}"
                )
            self._rewind(
                [day for day in merged_dates if day not in replay_dates], min(new_dates)
            )
        for day in sorted(new_dates | replay_dates):
            changes_df = nightly.compute_history_changes(
                self.table.read().filter("is_open"),
                nightly.aggregate_nightly_positions(erp_archive_df, [day]),
                day,
            )
            self._commit([*self.merged_dates(), day], changes_df)

    def catch_up(self, erp_archive_df: DataFrame) -> None:
        """Merge all archived dates. If no history exists, first build it from all but the latest date."""
        dates = nightly.get_archive_dates(erp_archive_df)
        self.create(erp_archive_df, dates[:-1])
        self.merge(erp_archive_df, *dates)

    def read(self) -> DataFrame:
        """Return all periods. ``valid_to`` is exclusive, and null for open periods."""
        return self.table.read().drop("is_open")

    def _rewind(self, retained_dates: Sequence[date], cutoff_date: date) -> None:
        periods_df = self.read()
        starts_after_cutoff = col("valid_from") > date_literal(cutoff_date)
        to_reopen_df = periods_df.filter(
            ~starts_after_cutoff & (col("valid_to") > date_literal(cutoff_date))
        )
        self._commit(
            retained_dates,
            to_reopen_df.withColumn("valid_to", lit(None)),
            retire=periods_df.filter(starts_after_cutoff),
        )

    def _commit(
        self,
        dates: Sequence[date],
        periods_df: DataFrame,
        retire: DataFrame | None = None,
    ) -> None:
        """Commit the next batch. Its dates file is written first, but only takes effect once the batch commits."""
        batch_id = (self.table.last_batch() or 0) + 1
        self._files.write_text(self._dates_file(batch_id), "\n".join(map(str, dates)))
        self.table.commit(
            batch_id, periods_df.withColumn("is_open", col("valid_to").isNull()), retire
        )

    def _dates_file(self, batch_id: int) -> str:
        return f"{self.table.path}/_dates/{batch_id}.txt"
