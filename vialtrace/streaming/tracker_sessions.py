"""Sessionize tracker readings to expose gaps in reporting during transit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_micros

from vialtrace.functions.instants import MICROS_PER_MINUTE, micros_between
from vialtrace.streaming.job import is_epoch_committed
from vialtrace.streaming.settling import (
    WatermarkedTable,
    TrackerJob,
    filter_countable_messages,
)

# An inactivity gap longer than this ends a session.
SESSION_GAP_MICROS = 60 * MICROS_PER_MINUTE


def _merge_periods(periods: DataFrame, group_key: Column) -> DataFrame:
    """Merge periods that share a shipment and ``group_key`` into a single period."""
    merged_df = periods.groupBy("shipment_id", group_key.alias("label")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return merged_df.drop("label")


def _aggregate_by_time_bucket(messages: DataFrame) -> DataFrame:
    """Pre-aggregate messages into buckets as wide as the session gap, so no gap within a bucket can end a session."""
    message_periods = messages.selectExpr(
        "shipment_id",
        "measured_at AS session_start",
        "measured_at AS session_end",
        "1L AS messages",
        "received_at AS last_received_at",
    )
    return _merge_periods(
        message_periods, floor(unix_micros("session_start") / SESSION_GAP_MICROS)
    )


def _sessionize(periods: DataFrame) -> DataFrame:
    """Merge periods that overlap or are separated by no more than the session gap."""
    shipment_window = Window.partitionBy("shipment_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        shipment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = periods.withColumn(
        "follows_silence",
        micros_between(max_previous_end, "session_start") > SESSION_GAP_MICROS,
    ).withColumn("session", count_if("follows_silence").over(shipment_window))
    return _merge_periods(numbered_df, col("session"))


class TrackerSessions(TrackerJob):
    """Maintains one row per session, including open sessions. A late message can merge two sessions.

    Spark's session windows would emit a session only a day after it ends, and would send all of a
    shipment's messages to one task. Here a task receives at most one row per shipment and hour.
    """

    name = "tracker_sessions"

    def advance(
        self, new_messages: DataFrame, watermark: int | None, epoch: int
    ) -> None:
        table = WatermarkedTable(self.warehouse, self.name)
        if not is_epoch_committed(table, epoch):
            is_closed = unix_micros("session_end") + SESSION_GAP_MICROS < lit(watermark)
            table.advance(
                _sessionize(
                    table.with_open_rows(
                        _aggregate_by_time_bucket(
                            filter_countable_messages(new_messages)
                        )
                    )
                ),
                is_closed,
                epoch=epoch,
            )

    def result(self) -> DataFrame:
        return WatermarkedTable(self.warehouse, self.name).read().drop("is_settled")
