"""Stage, audit and publish each CSV file as it arrives in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from vialtrace.feeds import Feed
from vialtrace.sources.landing import LandingZone
from vialtrace.streaming.job import StreamJob
from vialtrace.warehouse.branches import (
    BRANCH_COLUMN,
    SECTION_SEPARATOR,
    with_batch_branch,
)
from vialtrace.warehouse.layout import Warehouse


class FileIngest(StreamJob):
    """Loads one feed into bronze, auditing each file independently.

    A micro-batch creates one branch per batch date, with a section per file, so neither the manifest nor the
    number of commits grows with the file count. Completed branches are skipped, so each file is published exactly once.
    Load a feed with either this job or the scheduled ingest, not both: they name their branches differently.
    """

    def __init__(self, warehouse: Warehouse, landing: LandingZone, feed: Feed) -> None:
        super().__init__(warehouse)
        self.name = f"ingest_{feed.name}"
        self._landing = landing
        self._feed = feed

    def source(self) -> DataFrame:
        return self._landing.line_stream(self._feed)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        records = with_batch_branch(self._landing.records(self._feed, batch_df))
        section = concat(
            BRANCH_COLUMN, lit(f".arrival-{epoch:010d}{SECTION_SEPARATOR}"), "landed_as"
        )
        table = self.warehouse.bronze(self._feed)
        table.load(records.withColumn(BRANCH_COLUMN, section))
        self.warehouse.ledger(self._feed).record(table)

    def result(self) -> DataFrame:
        """Return the ingest outcome for each file with at least one accepted or rejected line."""
        files = (
            self.warehouse.ledger(self._feed)
            .read()
            .filter("line_count > skipped_lines")
        )
        return files.selectExpr(
            "file_name",
            "rejected_lines",
            "published_count",
            "quarantined_count",
            "published_count > 0 AND quarantined_count = 0 AS fast_forwarded",
        )
