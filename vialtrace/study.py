"""Read a directory of raw Parquet tables, running audits and anomaly detection on the fly.

This gives reports the same rows as a warehouse's silver and gold tables, without materializing them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType, StringType, StructType

from vialtrace.anomalies import Detector
from vialtrace.feeds import SHIPMENTS, Feed, make_schema
from vialtrace.operators.versions import get_latest_wide_rows, get_latest_versions
from vialtrace.runtime import new_scratch_path
from vialtrace.settings import REPORTING_DATE, Settings
from vialtrace.sources.landing import LandingZone
from vialtrace.trackers import NOTICE_SCHEMA, TRACKER_SCHEMA

EXTRACT_LINE_SCHEMA = make_schema(
    file_name=StringType(),
    line_no=LongType(),
    feed=StringType(),
    batch_date=DateType(),
    line_text=StringType(),
)

RowWiseTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Study:
    """Reads the tables at ``<data_dir>/<name>.parquet``, each a Parquet file or a directory of them."""

    spark: SparkSession
    data_dir: str
    settings: Settings = Settings(as_of=REPORTING_DATE)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    def delivered(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows, typed but not audited."""
        return self._table(feed.name, feed.schema)

    def labels(self, feed: Feed) -> DataFrame:
        """Read the ground-truth labels for a feed's records, one row per id."""
        return self._table(feed.label_table, feed.label_schema)

    def tracker_readings(self) -> DataFrame:
        """Read the live tracker messages."""
        return self._table("tracker_readings", TRACKER_SCHEMA)

    def dispatch_notices(self) -> DataFrame:
        """Read the dispatch notices sent by depots."""
        return self._table("dispatch_notices", NOTICE_SCHEMA)

    def extract_lines(self) -> DataFrame:
        """Read the raw lines of CSV files that have not been ingested yet."""
        return self._table("extract_lines", EXTRACT_LINE_SCHEMA)

    def land_extracts(self, *feeds: Feed) -> str:
        """Write the given feeds' extract lines as CSV files and return the new landing directory."""
        landing_dir = new_scratch_path(self.spark, "landing")
        feed_filter = col("feed").isin([feed.name for feed in feeds])
        LandingZone(self.spark, landing_dir).lay_out(
            self.extract_lines().filter(feed_filter)
        )
        return landing_dir

    def published(
        self, feed: Feed, transform: RowWiseTransform = lambda df: df
    ) -> DataFrame:
        """Return all record versions that pass the audit, with the silver layer's derived columns.

        ``transform`` adds further columns row by row. It runs before any shuffle, so a report that
        reduces a log to a few metrics shuffles only those metrics rather than the whole log.
        """
        return feed.audit(transform(feed.enrich(self.delivered(feed)))).valid_rows()

    def current(
        self, feed: Feed, transform: RowWiseTransform = lambda df: df
    ) -> DataFrame:
        """Return the latest published version of each record. See :meth:`published` for ``transform``."""
        return get_latest_versions(self.published(feed, transform), feed.id_column)

    def current_with_logs(self) -> DataFrame:
        """Return the current shipments, for reports that need the full temperature log."""
        return SHIPMENTS.enrich(
            get_latest_wide_rows(SHIPMENTS.audit(self.delivered(SHIPMENTS)))
        )

    def verdicts(self, detector: Detector) -> DataFrame:
        """Return the current records of a detector's feed with its verdict columns, as in its gold table."""
        verdicts_df = self.current(
            detector.feed, lambda df: detector.judge(df, self.settings)
        )
        return verdicts_df.drop("temperature_log")
