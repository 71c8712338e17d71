"""Generate an update file per archived night, withdrawing only surplus confirmed over several nights."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, concat_ws, sort_array

from stockalign.functions.times import date_literal, is_in_dates
from stockalign.operators import nightly
from stockalign.operators.allocate import (
    allocate,
    to_update_records,
    withdrawal_demands,
)
from stockalign.operators.classify import with_configured_category
from stockalign.operators.nightly import SNAPSHOT_KEY
from stockalign.operators.reconcile import filter_by_depots, pivot_depots, with_gap
from stockalign.operators.regulate import regulate
from stockalign.operators.relational import join_on, union_all
from stockalign.plans.archive import Archive
from stockalign.scratch import materialize
from stockalign.session import run_concurrently
from stockalign.sources.files import FileSystem
from stockalign.sources.update_file import (
    read_update_file,
    mark_update_file_outdated,
    write_update_file_per_value,
)

logger = logging.getLogger(__name__)


class NightlyUpdates:
    """Writes ``base_dir/nightly_updates/<date>.csv`` for each night on which both extracts pass validation.

    Each night is computed from its own extracts: earlier files are not subtracted, and later nights are ignored.
    """

    def __init__(self, archive: Archive, base_dir: str) -> None:
        archive.settings.reject("the nightly update files", "needs_flags")
        self.archive = archive
        self.path = f"{base_dir}/nightly_updates"

    @cached_property
    def skipped(self) -> dict[date, str]:
        """Skipped dates mapped to their failure reasons, such as ``erp SHRUNK, wms MISSING``."""
        reasons = array_join(
            sort_array(collect_list(concat_ws(" ", "source", "status"))), ", "
        )
        failed_checks_df = self.archive.check().filter("status != 'OK'")
        return dict(
            sorted(failed_checks_df.groupBy("snapshot_date").agg(reasons).collect())
        )

    def run(self, dates: Sequence[date] | None = None) -> list[date]:
        """Overwrite only the files for the given dates (all by default) and return the nights written."""
        archived_dates = {*self.archive.nights, *self.skipped}
        requested_dates = archived_dates if dates is None else set(dates)
        if missing_dates := sorted(requested_dates - archived_dates):
            raise ValueError(
                f"no extract is archived for {', '.join(map(str, missing_dates))}"
            )
        for day in sorted(requested_dates & self.skipped.keys()):
            logger.warning("skipped %s: %s", day, self.skipped[day])
            mark_update_file_outdated(self.archive.spark, self.file(day))
        nights = sorted(requested_dates - self.skipped.keys())
        paths = {str(night): self.file(night) for night in nights}
        write_update_file_per_value(self.records(nights), "snapshot_date", paths)
        return nights

    def records(self, nights: Sequence[date]) -> DataFrame:
        """Compute the update records for the given nights in one pass."""
        archive = self.archive
        settings = self.archive.settings
        is_requested = is_in_dates("snapshot_date", nights)
        nights_with_lookback = nightly.include_lookback_nights(nights, archive.nights)
        confirmed_df = nightly.filter_confirmed_surplus(
            archive.compare(nights_with_lookback), archive.nights
        ).filter(is_requested)
        # Treat unconfirmed surplus as WMS stock so that it is not withdrawn.
        confirmed_df = confirmed_df.select(
            *SNAPSHOT_KEY,
            (col("qty_wms") + col("surplus") - col("confirmed")).alias("qty_wms"),
        )

        depots = settings.regulated_depots
        erp_df = with_configured_category(
            nightly.standardize_erp_archive(archive.erp.filter(is_requested)), settings
        )
        erp_df = materialize(
            join_on(filter_by_depots(erp_df, depots), confirmed_df, SNAPSHOT_KEY)
        )
        comparison_df = with_gap(
            pivot_depots(erp_df, depots, [*SNAPSHOT_KEY, "item_type", "qty_wms"]),
            depots,
        )
        demands_df = withdrawal_demands(
            regulate(comparison_df, settings.withdrawal_rules), SNAPSHOT_KEY
        )
        return to_update_records(
            allocate(demands_df, erp_df, SNAPSHOT_KEY),
            settings.record_constants,
            keep=["snapshot_date"],
        )

    def file(self, night: date) -> str:
        """Return the path of a night's update file, which may not exist."""
        return f"{self.path}/{night}.csv"

    def read(self) -> DataFrame:
        """Read the records from all nightly update files."""
        spark = self.archive.spark
        file_names = [
            name
            for name in FileSystem(spark, self.path).names(self.path)
            if name.endswith(".csv")
        ]

        def read_with_snapshot_date(night: date) -> DataFrame:
            return read_update_file(spark, self.file(night)).select(
                date_literal(night).alias("snapshot_date"), "*"
            )

        read_tasks = [
            partial(
                read_with_snapshot_date, date.fromisoformat(name.removesuffix(".csv"))
            )
            for name in file_names
        ]
        return (
            union_all(run_concurrently(spark, *read_tasks))
            if read_tasks
            else self.records([])
        )
