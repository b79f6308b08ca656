"""Event-time watermarking and deduplication for tracker streams.

Messages arrive in the order the gateway received them, and count only if received within a day of being
measured. The watermark (stored as ``horizon``) trails the latest receipt time by a day; anything before it is final.

The jobs keep their state in Parquet tables. Unlike Spark's state stores, these use no heap regardless of micro-batch
size, and bursts of duplicates are pre-aggregated map-side instead of being shuffled to a single task.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    trunc,
    unix_micros,
    when,
)

from vialtrace.functions.instants import MICROS_PER_HOUR, micros_between, utc_date
from vialtrace.functions.readings import is_plausible
from vialtrace.runtime import checkpoint
from vialtrace.streaming.job import StreamJob, is_epoch_committed
from vialtrace.trackers import MAX_DELAY_HOURS
from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.table import Table

MAX_DELAY_MICROS = MAX_DELAY_HOURS * MICROS_PER_HOUR


def is_on_time() -> Column:
    """Return whether a message was received at or after its measurement time and within the maximum delay."""
    return micros_between("measured_at", "received_at").between(0, MAX_DELAY_MICROS)


def rejection_reason() -> Column:
    """Return the first reason a message can never be checked against a temperature range, or null if it is valid."""
    return (
        when(isnull("shipment_id"), "missing_shipment_id")
        .when(isnull("measured_at"), "missing_measured_at")
        .when(isnull("temp_c"), "missing_temp_c")
        .when(~is_plausible(col("temp_c")), "implausible_temp")
        .when(col("received_at") < col("measured_at"), "clock_ahead")
        .when(~is_on_time(), "too_late")
    )


def is_before_watermark(timestamp_col: str, watermark: int | None) -> Column:
    """Return whether a timestamp is before the watermark. False if it is null or there is no watermark yet."""
    return (unix_micros(timestamp_col) < lit(watermark)).eqNullSafe(True)


def max_position(*positions: int | None) -> int | None:
    """Return the latest stream position, ignoring ``None`` values, or ``None`` if no position is known."""
    return max(
        (position for position in positions if position is not None), default=None
    )


class TrackerJob(StreamJob):
    """Base class for jobs that deduplicate messages. Only ids received since the watermark are kept in state."""

    def __init__(self, warehouse: Warehouse, messages: DataFrame) -> None:
        super().__init__(warehouse)
        self._messages = messages

    def source(self) -> DataFrame:
        return self._messages

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        # The ids are committed last, so a retry starts from the same state and completes the remaining writes.
        dedup_table = Table(self.spark, self.state_path("seen_messages"))
        if is_epoch_committed(dedup_table, epoch):
            return
        seen_ids = (
            dedup_table.read()
            if dedup_table.exists
            else batch_df.select("reading_id", "received_at").limit(0)
        )
        incoming = checkpoint(
            batch_df.groupBy(*batch_df.columns)
            .agg(count("*").alias("deliveries"))
            .join(
                seen_ids.selectExpr("reading_id", "false AS is_new"),
                "reading_id",
                "left",
            )
            .fillna({"is_new": True})
            .withColumn(
                "is_out_of_order",
                is_before_watermark("measured_at", dedup_table.marks.get("horizon")),
            )
        )
        batch_watermark = incoming.agg(
            unix_micros(F.max("received_at")) - MAX_DELAY_MICROS
        ).first()[0]
        watermark = max_position(dedup_table.marks.get("horizon"), batch_watermark)
        self.advance(incoming, watermark, epoch)
        all_ids = seen_ids.unionByName(
            incoming.filter("is_new").select(*seen_ids.columns)
        )
        dedup_table.overwrite(
            all_ids.filter(~is_before_watermark("received_at", watermark)),
            epoch=epoch,
            horizon=watermark,
        )

    @abstractmethod
    def advance(self, incoming: DataFrame, watermark: int | None, epoch: int) -> None:
        """Process the distinct messages of a micro-batch. Must be idempotent.

        Each message has a ``deliveries`` count and the flags ``is_new`` and ``is_out_of_order``. The latter means it was
        measured before the previous watermark. For an on-time message, that requires a stream not in order of receipt.
        """


def filter_countable_messages(incoming: DataFrame) -> DataFrame:
    """Return the new, in-order, on-time messages that have a shipment id."""
    return incoming.filter(
        "is_new AND NOT is_out_of_order AND shipment_id IS NOT NULL"
    ).filter(is_on_time())


class WatermarkedTable(Table):
    """A gold table partitioned into ``open`` rows, which may still change, and ``settled`` rows, which are final.

    An update rewrites only the open rows, so its cost doesn't grow with the stream's history.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        super().__init__(
            warehouse.spark,
            warehouse.gold_path(name),
            "IF(is_settled, 'settled', 'open')",
        )

    def with_open_rows(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the stored rows that may still change."""
        return (
            self.read(["open"]).drop("is_settled").unionByName(rows)
            if self.exists
            else rows
        )

    def advance(self, rows: DataFrame, is_final: Column, **marks: Any) -> None:
        """Replace the open rows with ``rows``, finalizing those that match ``is_final``."""
        self.replace(
            ["open"], rows.withColumn("is_settled", is_final.eqNullSafe(True)), **marks
        )


class ReadingBuffer(Table):
    """State table of recent readings and of pending readings whose shipment's temperature range is still unknown.

    Pending readings are partitioned by month in the ``shelf`` column. A partition is reprocessed only when
    one of its shipments becomes known.
    """

    RECENT = "recent"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "shelf")

    def waiting(self) -> DataFrame:
        """Return all pending readings."""
        return self.read(set(self.partitions) - {self.RECENT})

    def shelves_awaiting(self, shipments: DataFrame) -> list[str]:
        """Return the partitions with pending readings for any of ``shipments``. Collects one name per month."""
        if set(self.partitions) <= {self.RECENT}:
            return []
        matched = (
            self.waiting()
            .select("shipment_id", "shelf")
            .distinct()
            .join(shipments, "shipment_id", "left_semi")
        )
        return [row.shelf for row in matched.select("shelf").distinct().collect()]

    def with_rows_of(self, partitions: list[str], rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the recent readings and the pending readings in ``partitions``."""
        return (
            rows.unionByName(self.read([self.RECENT, *partitions]).drop("shelf"), True)
            if self.exists
            else rows
        )

    def put_back(self, partitions: list[str], rows: DataFrame, **marks: Any) -> None:
        """Replace the partitions read by :meth:`with_rows_of` with ``rows``. Recent rows have a null ``waiting_since``."""
        partition_key = coalesce(
            trunc(utc_date("waiting_since"), "month").cast("string"), lit(self.RECENT)
        )
        self.replace(
            [self.RECENT, *partitions],
            rows.withColumn("shelf", partition_key).drop("waiting_since"),
            **marks,
        )
