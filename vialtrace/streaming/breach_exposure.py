"""Join the shipment and dosing streams to count the doses given shortly after each breached delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lit,
    timestamp_seconds,
    trunc,
    when,
)

from vialtrace.anomalies import COLD_CHAIN
from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, Feed
from vialtrace.functions.instants import SECONDS_PER_DAY, utc_date
from vialtrace.operators.unions import union_all, union_tagged
from vialtrace.plans.dosing.supply import EXPOSURE_DAYS, breach_exposure
from vialtrace.runtime import checkpoint, run_concurrently
from vialtrace.settings import Settings
from vialtrace.streaming.job import StreamJob
from vialtrace.warehouse.branches import (
    BRANCH_COLUMN,
    collect_branch_names,
    with_batch_branch,
)
from vialtrace.warehouse.current import CurrentTable
from vialtrace.warehouse.layout import Warehouse

# Columns stored in each feed's state table of current records.
PROJECTED_COLUMNS = {
    SHIPMENTS: [
        "shipment_id",
        "trial_id",
        "destination_site",
        "actual_arrival",
        "is_breach",
        "severity",
    ],
    DOSING_EVENTS: ["event_id", "trial_id", "site_id", "actual_date"],
}


def _affected_arrival_months(feed: Feed) -> Column:
    """Return the shipment arrival months whose exposure a record can affect."""
    if feed is SHIPMENTS:
        return when(col("is_breach"), array(trunc(utc_date("actual_arrival"), "month")))
    return array(
        *[trunc(date_sub("actual_date", days), "month") for days in (0, EXPOSURE_DAYS)]
    )


def _affects_months(feed: Feed, months: Sequence[Row]) -> Column:
    """Build a filter for records that affect any of ``months``, using plain ranges for Parquet predicate pushdown."""
    if len(months) != 1:
        mid = len(months) // 2
        return (
            _affects_months(feed, months[:mid]) | _affects_months(feed, months[mid:])
            if months
            else lit(False)
        )
    start, end = lit(months[0].first_day), lit(months[0].end_day)
    if feed is SHIPMENTS:
        start, end = (
            timestamp_seconds(day.cast("long") * SECONDS_PER_DAY)
            for day in (start, end)
        )
        return (col("actual_arrival") >= start) & (col("actual_arrival") < end)
    start, end = date_from_unix_date(start), date_from_unix_date(end + EXPOSURE_DAYS)
    return (col("actual_date") >= start) & (col("actual_date") < end)


class BreachExposure(StreamJob):
    """Maintains one row per breached shipment, with the doses given at its site during the exposure window.

    Either stream may run ahead, batches may arrive arbitrarily late, and corrections replace earlier rows.
    A stream-stream join can't retract rows, so each stream is upserted into a table of current records
    and the affected arrival months are recomputed.
    """

    name = "breach_exposure"

    def __init__(
        self,
        warehouse: Warehouse,
        shipments: DataFrame,
        doses: DataFrame,
        settings: Settings,
    ) -> None:
        super().__init__(warehouse)
        self._shipments = shipments
        self._doses = doses
        self._settings = settings

    def source(self) -> DataFrame:
        # Column pruning doesn't cross foreachBatch, so derive what is needed from the temperature log and drop it here.
        evaluated = SHIPMENTS.suite.with_derived(
            COLD_CHAIN.judge(SHIPMENTS.enrich(self._shipments), self._settings)
        )
        streams = {
            SHIPMENTS.name: evaluated.drop("temperature_log"),
            DOSING_EVENTS.name: DOSING_EVENTS.enrich(self._doses),
        }
        return union_tagged("feed", streams)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        incoming = checkpoint(with_batch_branch(batch_df))
        merged_tables = run_concurrently(
            self.spark, lambda feed: self._merge(feed, incoming), PROJECTED_COLUMNS
        )
        tables = dict(zip(PROJECTED_COLUMNS, merged_tables))

        exposure_table = self.warehouse.gold(
            self.name, partition_by="trunc(arrival_date, 'month')"
        )
        months = self._months_changed(tables, exposure_table.marks)
        shipments, doses = (
            table.read().filter(_affects_months(feed, months))
            for feed, table in tables.items()
        )
        versions = {feed.name: table.version for feed, table in tables.items()}
        exposure_table.replace(
            [month.name for month in months],
            breach_exposure(shipments, doses),
            **versions,
        )

    def result(self) -> DataFrame:
        return self.warehouse.gold(self.name).read().drop("arrival_date")

    def _merge(self, feed: Feed, incoming: DataFrame) -> CurrentTable:
        table = CurrentTable(self.spark, self.state_path(feed.name), feed.id_column)
        feed_df = incoming.filter(col("feed") == feed.name)
        valid_df = (
            feed.audit(feed_df)
            .valid_rows()
            .select(*PROJECTED_COLUMNS[feed], "batch_date", BRANCH_COLUMN)
        )
        table.merge(valid_df, collect_branch_names(feed_df), offered=feed_df)
        return table

    @staticmethod
    def _months_changed(
        tables: dict[Feed, CurrentTable], processed_versions: dict[str, int]
    ) -> list[Row]:
        """Return the months affected by added, updated or removed records. Collects one row per month."""
        month_dfs = []
        for feed, table in tables.items():
            previous = table.at_version(processed_versions.get(feed.name, 0))
            changed_partitions = table.partitions_changed_since(previous)
            combined = union_all(
                snapshot.read(changed_partitions)
                for snapshot in (table, previous)
                if snapshot.exists
            )
            changed_rows = (
                combined.groupBy(*PROJECTED_COLUMNS[feed]).count().filter("count = 1")
            )
            month_dfs.append(
                changed_rows.select(
                    explode(_affected_arrival_months(feed)).alias("month")
                )
            )
        bounds = (
            "unix_date(month) AS first_day",
            "unix_date(add_months(month, 1)) AS end_day",
        )
        return sorted(
            union_all(month_dfs)
            .distinct()
            .selectExpr(*bounds, "string(month) AS name")
            .collect()
        )
