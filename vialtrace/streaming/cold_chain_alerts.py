"""Alert on sustained excursions from live tracker messages, without waiting for the shipment's temperature log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from vialtrace.functions.cold_chain import excursion_degrees
from vialtrace.functions.instants import minutes_between
from vialtrace.operators.joins import salted_join
from vialtrace.operators.series import Series
from vialtrace.operators.unions import union_all
from vialtrace.runtime import checkpoint, create_empty_df
from vialtrace.settings import DEFAULT_BREACH_MINUTES
from vialtrace.streaming.job import is_epoch_committed
from vialtrace.streaming.settling import (
    ReadingBuffer,
    WatermarkedTable,
    TrackerJob,
    rejection_reason,
    is_before_watermark,
)
from vialtrace.trackers import TRACKER_SCHEMA
from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.table import Table

MESSAGE_COLUMNS = TRACKER_SCHEMA.names
ALERT_COLUMNS = [
    "shipment_id",
    "run_start",
    "alert_at",
    "run_end",
    "readings",
    "max_excursion_c",
]


def _with_excursions(readings: DataFrame, shipments: DataFrame) -> DataFrame:
    """Fill in missing excursion ``degrees``, and set a ``reason`` on readings that can't be evaluated yet."""
    ranges = shipments.selectExpr("shipment_id", "min_c", "max_c", "true AS is_known")
    excursion = when(
        isnotnull("min_c"), excursion_degrees(col("temp_c"), col("min_c"), col("max_c"))
    )
    joined = salted_join(readings, ranges, ["shipment_id"], "left").withColumn(
        "degrees", coalesce("degrees", excursion)
    )
    reason = "IF(degrees IS NULL, IF(is_known, 'no_range', 'unknown_shipment'), NULL) AS reason"
    return joined.selectExpr(*MESSAGE_COLUMNS, "degrees", "readings", reason)


def _out_of_range_runs(
    series: Series, watermark: int | None, breach_minutes: float
) -> DataFrame:
    """Return one row per out-of-range run, with the alert columns and aggregates for the part before the watermark."""
    is_evaluated = isnull("reason")
    is_out_of_range = col("degrees") > 0
    ends_run = (is_evaluated & ~is_out_of_range).cast("int")
    # The running max of this struct identifies the first out-of-range reading since the last in-range one.
    start_key = when(
        is_evaluated & is_out_of_range,
        struct("ended", (-unix_micros("measured_at")).alias("earliness")),
    )
    readings = (
        series.running_sum("ended", ends_run)
        .running_max("opening", start_key)
        .rows.filter(is_evaluated)
        # Keep each run's readings and the in-range reading that ends it.
        .filter(col("ended") - ends_run == col("opening.ended"))
        .withColumn("run_start", timestamp_micros(-col("opening.earliness")))
    )

    def value_if(condition: Column, column: str) -> Column:
        return when(condition, col(column))

    is_sustained = minutes_between("run_start", "measured_at") >= breach_minutes
    is_final = is_out_of_range & is_before_watermark("measured_at", watermark)
    return readings.groupBy("shipment_id", "opening.ended", "run_start").agg(
        F.min(value_if(is_out_of_range & is_sustained, "measured_at")).alias(
            "alert_at"
        ),
        F.max(value_if(is_out_of_range, "measured_at")).alias("run_end"),
        F.sum(value_if(is_out_of_range, "readings")).alias("readings"),
        F.max("degrees").alias("max_excursion_c"),
        F.max(value_if(~is_out_of_range, "measured_at")).alias("back_in_range_at"),
        F.max(value_if(is_final, "measured_at")).alias("final_end"),
        F.sum(value_if(is_final, "readings")).alias("final_readings"),
        F.max(value_if(is_final, "degrees")).alias("final_peak"),
    )


def _readings_to_retain(
    series: Series, runs: DataFrame, watermark: int | None
) -> DataFrame:
    """Return the state for the next micro-batch: readings at or after the watermark, plus summaries of open runs.

    For a run that spans the watermark, the finalized part is compacted into three synthetic readings: its
    start with the count and peak so far, its alert time, and its last finalized reading.
    """
    recent = series.rows.filter(
        isnull("reason") & ~is_before_watermark("measured_at", watermark)
    )
    is_closed = is_before_watermark("back_in_range_at", watermark).eqNullSafe(True)
    synthetic_readings = runs.filter(isnotnull("final_end") & ~is_closed).selectExpr(
        "shipment_id",
        "final_peak AS degrees",
        """stack(3, run_start, final_readings, least(alert_at, final_end), 0L, final_end, 0L)
           AS (measured_at, readings)""",
    )
    return union_all(
        [recent.select(*MESSAGE_COLUMNS, "degrees", "readings"), synthetic_readings]
    )


class ColdChainAlerts(TrackerJob):
    """Maintains one alert per run of out-of-range readings that lasts at least ``breach_minutes``.

    An alert is emitted as soon as its run is long enough. Until the watermark passes the end of the run, a
    late reading can still extend or split it. The job buffers the last day's readings, along with those of
    shipments whose temperature range is still unknown, which are evaluated once the range is available.

    Args:
        messages: The tracker stream, in order of receipt.
        shipments: Returns the current shipments. Called for every micro-batch to pick up new ones.
    """

    name = "cold_chain_alerts"

    def __init__(
        self,
        warehouse: Warehouse,
        messages: DataFrame,
        shipments: Callable[[], DataFrame],
        breach_minutes: float = DEFAULT_BREACH_MINUTES,
    ) -> None:
        super().__init__(warehouse, messages)
        self._shipments = shipments
        self._breach_minutes = breach_minutes

    def advance(self, incoming: DataFrame, watermark: int | None, epoch: int) -> None:
        reason = coalesce(
            rejection_reason(), when(col("is_out_of_order"), "out_of_stream_order")
        )
        flagged = incoming.withColumn("reason", reason)
        self._store_unusable(flagged, epoch)
        if not is_epoch_committed(self._held(), epoch):
            self._judge(flagged.filter("is_new AND reason IS NULL"), watermark, epoch)

    def catch_up(self) -> None:
        """Process available input, then evaluate pending readings whose range is now known, even with no new messages."""
        super().catch_up()
        buffer = self._held()
        if buffer.shelves_awaiting(self._shipments().filter("min_c IS NOT NULL")):
            self._judge(
                create_empty_df(self.spark, TRACKER_SCHEMA),
                buffer.marks["horizon"],
                buffer.marks["epoch"],
            )

    def result(self) -> DataFrame:
        return WatermarkedTable(self.warehouse, self.name).read().select(*ALERT_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return one row per message and ``reason``, with the number of unused deliveries in ``messages``.

        Rows with the reason ``unknown_shipment`` or ``no_range`` are pending, and drop out once evaluated.
        """
        unused = union_all(
            [
                self._unusable().read(),
                self._held().waiting().withColumn("messages", lit(1)),
            ]
        )
        counts = unused.groupBy("reason", *MESSAGE_COLUMNS).agg(
            F.sum("messages").alias("messages")
        )
        return counts.select(
            "reading_id",
            "reason",
            "messages",
            "shipment_id",
            "measured_at",
            "received_at",
        )

    def _held(self) -> ReadingBuffer:
        return ReadingBuffer(self.spark, self.state_path("held_readings"))

    def _unusable(self) -> Table:
        return self.warehouse.gold(f"{self.name}_set_aside")

    def _store_unusable(self, flagged: DataFrame, epoch: int) -> None:
        table = self._unusable()
        if not is_epoch_committed(table, epoch):
            unpivot_expr = "stack(2, reason, bigint(is_new), 'duplicate', deliveries - bigint(is_new)) AS (reason, messages)"
            rejected = flagged.selectExpr(*MESSAGE_COLUMNS, unpivot_expr).filter(
                "reason IS NOT NULL AND messages > 0"
            )
            table.append(rejected, epoch=epoch)

    def _judge(self, new_df: DataFrame, watermark: int | None, epoch: int) -> None:
        """Compute runs from the new and buffered readings, write the alerts, and then update the buffer."""
        buffer = self._held()
        shipments = self._shipments()
        partitions = buffer.shelves_awaiting(shipments.filter("min_c IS NOT NULL"))
        readings = buffer.with_rows_of(
            partitions,
            new_df.selectExpr(
                *MESSAGE_COLUMNS, "double(NULL) AS degrees", "1L AS readings"
            ),
        )
        series = Series.of(
            _with_excursions(readings, shipments),
            ["shipment_id"],
            ["measured_at", "reading_id"],
        )
        runs = checkpoint(_out_of_range_runs(series, watermark, self._breach_minutes))

        alerts = WatermarkedTable(self.warehouse, self.name)
        sustained_runs = runs.filter("alert_at IS NOT NULL").select(
            *ALERT_COLUMNS, "back_in_range_at"
        )
        if alerts.version > buffer.marks.get("alerts_version", 0):
            # A previous attempt committed its alerts but not the buffer, so skip the alerts it already finalized.
            sustained_runs = sustained_runs.join(
                alerts.read(["settled"]), ["shipment_id", "run_start"], "left_anti"
            )
        alerts.advance(
            sustained_runs, is_before_watermark("back_in_range_at", watermark)
        )

        pending = series.rows.filter("reason IS NOT NULL").withColumn(
            "waiting_since", col("received_at")
        )
        retained = union_all([pending, _readings_to_retain(series, runs, watermark)])
        buffer.put_back(
            partitions,
            retained,
            epoch=epoch,
            horizon=watermark,
            alerts_version=alerts.version,
        )
