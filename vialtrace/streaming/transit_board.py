"""Live status board of announced shipments, used to detect temperature breaches before delivery.

Dispatch notices and tracker readings are *events* on one timeline per shipment: notices are ordered by receipt time,
readings by measurement time. Each reading is evaluated against the latest preceding notice, or else the first notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from vialtrace.functions.instants import minutes_between, utc_date
from vialtrace.functions.readings import range_bounds
from vialtrace.operators.series import Series
from vialtrace.operators.unions import union_all
from vialtrace.runtime import checkpoint
from vialtrace.settings import DEFAULT_BREACH_MINUTES
from vialtrace.streaming.job import StreamJob, is_epoch_committed
from vialtrace.streaming.settling import (
    MAX_DELAY_MICROS,
    ReadingBuffer,
    rejection_reason,
    max_position,
    is_before_watermark,
)
from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.table import Table

ALERTS_TABLE = "transit_alerts"
EVENT_ORDER = ["at", "is_reading", "event_id"]
EVENT_COLUMNS = [*EVENT_ORDER, "temp_c", "notice"]
# Extra columns of a summary event (a final event that aggregates all earlier ones), with their values for regular events.
SUMMARY_EXPRESSIONS = {
    "readings": "bigint(is_reading)",
    "is_out": "boolean(NULL)",
    "run_start": "timestamp(NULL)",
    "alert_at": "timestamp(NULL)",
    "announced_at": "notice.received_at",
}


def _to_notice_events(notices: DataFrame) -> DataFrame:
    min_c, max_c = range_bounds(col("required_temp_range"))
    notice_fields = (
        "received_at",
        "notice_id",
        min_c.alias("min_c"),
        max_c.alias("max_c"),
    )
    return notices.select(
        "shipment_id",
        "received_at",
        col("received_at").alias("at"),
        lit(False).alias("is_reading"),
        col("notice_id").alias("event_id"),
        struct(*notice_fields, "destination_site", "expected_arrival").alias("notice"),
        (isnotnull("shipment_id") & min_c.isNotNull()).alias("is_usable"),
    )


def _to_reading_events(messages: DataFrame) -> DataFrame:
    flagged_df = messages.withColumn(
        "is_usable", rejection_reason().isNull()
    ).withColumn("is_reading", lit(True))
    return flagged_df.withColumnsRenamed(
        {"measured_at": "at", "reading_id": "event_id"}
    )


def _with_active_notice(events: DataFrame) -> Series:
    """Return the timelines with each event's active notice as ``terms``, or null if the shipment has no notice."""
    # A copy of the first notice with a null timestamp sorts first, so it also covers earlier readings.
    first_notices = (
        events.filter("NOT is_reading")
        .groupBy("shipment_id")
        .agg(F.min("notice").alias("notice"))
    )
    timelines = Series.of(
        union_all([events, first_notices]), ["shipment_id"], EVENT_ORDER
    )
    return timelines.running_max("terms", col("notice")).stored()


def _is_final(watermark: int | None) -> Column:
    """Check that no earlier event, and no notice that would replace the active one, can still arrive."""
    return is_before_watermark("at", watermark) & is_before_watermark(
        "terms.received_at", watermark
    )


def _build_board_rows(
    timelines: Series, watermark: int | None, breach_minutes: float
) -> DataFrame:
    """Build one row per announced shipment. ``stand_ins`` holds its latest final notice and reading as summary events."""
    is_out = coalesce("is_out", expr("temp_c < terms.min_c OR temp_c > terms.max_c"))
    # This key is greatest for the first out-of-range reading since the last in-range one.
    run_start_key = when(
        is_out,
        struct("ended", (-unix_micros(coalesce("run_start", "at"))).alias("earliness")),
    )
    run_start = when(is_out, timestamp_micros(-col("opening.earliness")))
    alert_at = coalesce(
        "alert_at", when(minutes_between(run_start, "at") >= breach_minutes, col("at"))
    )
    evaluated_df = (
        timelines.running_sum("ended", (~is_out).cast("int"))
        .running_max("opening", run_start_key)
        .rows.filter("terms IS NOT NULL AND at IS NOT NULL")
        .withColumns({"is_out": is_out, "run_start": run_start, "alert_at": alert_at})
    )

    aggregates = [
        F.sum("readings").alias("readings"),
        *(F.min(name).alias(name) for name in ("alert_at", "announced_at")),
    ]
    event_groups = evaluated_df.groupBy(
        "shipment_id", "is_reading", _is_final(watermark).alias("is_final")
    )
    event_groups = event_groups.agg(
        F.max(struct(*EVENT_COLUMNS, "is_out", "run_start")).alias("last"), *aggregates
    )
    summary_event = struct(
        *(f"last.{name}" for name in (*EVENT_COLUMNS, "is_out", "run_start")),
        *event_groups.columns[-len(aggregates) :],
    )
    shipments = event_groups.groupBy("shipment_id").agg(
        F.max("last.notice").alias("notice"),
        F.max(when(col("is_reading"), col("last"))).alias("reading"),
        collect_list(when(col("is_final"), summary_event)).alias("stand_ins"),
        *aggregates,
    )
    return shipments.withColumn(
        "month", trunc(utc_date("announced_at"), "month").cast("string")
    ).selectExpr(
        "shipment_id",
        "notice.destination_site",
        "notice.expected_arrival",
        "readings",
        "reading.at AS last_measured_at",
        "reading.temp_c AS last_temp_c",
        "alert_at",
        """CASE WHEN alert_at IS NOT NULL THEN 'breached' WHEN readings = 0 THEN 'no_readings'
           WHEN reading.is_out THEN 'out_of_range' ELSE 'in_range' END AS state""",
        "month",
        "stand_ins",
    )


class TransitBoard(StreamJob):
    """Maintains one row per announced shipment, and an alerts table of shipments that stayed out of range too long.

    Either stream may run ahead. An event is final once both watermarks have passed it, and is then compacted into its
    shipment's row. Until then it is buffered and re-evaluated; readings without a notice are buffered indefinitely.
    The board is partitioned by announcement month, and only partitions with an active shipment are rewritten.
    """

    name = "transit_board"

    def __init__(
        self,
        warehouse: Warehouse,
        notices: DataFrame,
        messages: DataFrame,
        breach_minutes: float = DEFAULT_BREACH_MINUTES,
    ) -> None:
        super().__init__(warehouse)
        self._notices = notices
        self._messages = messages
        self._breach_minutes = breach_minutes

    def source(self) -> DataFrame:
        return union_all(
            [_to_notice_events(self._notices), _to_reading_events(self._messages)]
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        # The buffer is committed last, so a retry starts from the same state and completes the remaining writes.
        buffer = ReadingBuffer(self.spark, self.state_path("held_events"))
        if is_epoch_committed(buffer, epoch):
            return
        stream_watermarks = self._progress(batch_df, buffer.marks)
        watermark = (
            None
            if None in stream_watermarks.values()
            else min(stream_watermarks.values())
        )
        is_late = col("is_reading") & is_before_watermark(
            "at", buffer.marks.get("readings_until")
        )
        new_events = batch_df.filter(col("is_usable") & ~is_late).select(
            "shipment_id", *EVENT_COLUMNS
        )
        buffer_partitions = buffer.shelves_awaiting(
            new_events.filter("NOT is_reading").select("shipment_id").distinct()
        )
        events = checkpoint(
            buffer.with_rows_of(buffer_partitions, new_events).distinct()
        )

        board = self._table(self.name)
        active_ids = events.select("shipment_id").distinct()
        previous_board = board.at_version(buffer.marks.get("board_version", 0))
        timelines = [
            events.withColumns(
                {
                    name: expr(expression)
                    for name, expression in SUMMARY_EXPRESSIONS.items()
                }
            )
        ]
        if previous_board.exists:
            existing_df = previous_board.read().join(
                active_ids, "shipment_id", "left_semi"
            )
            timelines.append(existing_df.select("shipment_id", inline("stand_ins")))
        timelines = _with_active_notice(union_all(timelines))
        self._store(
            board,
            checkpoint(_build_board_rows(timelines, watermark, self._breach_minutes)),
            epoch,
        )

        pending_events = timelines.rows.filter(isnotnull("at") & ~_is_final(watermark))
        buffer_df = pending_events.selectExpr(
            "shipment_id",
            *EVENT_COLUMNS,
            "IF(terms IS NULL, at, NULL) AS waiting_since",
        )
        buffer.put_back(
            buffer_partitions,
            buffer_df,
            epoch=epoch,
            board_version=board.version,
            **stream_watermarks,
        )

    def result(self) -> DataFrame:
        return self._table(self.name).read().drop("month", "stand_ins")

    def alerts(self) -> DataFrame:
        """Return the breached shipments with their destination and expected arrival time."""
        return self._table(ALERTS_TABLE).read().drop("month")

    def _table(self, name: str) -> Table:
        return self.warehouse.gold(name, partition_by="month")

    @staticmethod
    def _progress(batch_df: DataFrame, commit_metadata: dict) -> dict[str, int | None]:
        """Return each stream's watermark: the time, in microseconds, before which no more events can arrive."""
        batch_watermarks = batch_df.selectExpr(
            "unix_micros(max(received_at) FILTER (WHERE NOT is_reading)) AS notices_until",
            f"unix_micros(max(received_at) FILTER (WHERE is_reading)) - {MAX_DELAY_MICROS} AS readings_until",
        )
        return {
            name: max_position(watermark, commit_metadata.get(name))
            for name, watermark in batch_watermarks.first().asDict().items()
        }

    def _store(self, board: Table, updates_df: DataFrame, epoch: int) -> None:
        """Upsert rows into the board and refresh the alerts. Collects one partition value per month to the driver."""
        months = [row.month for row in updates_df.select("month").distinct().collect()]
        if not is_epoch_committed(board, epoch):
            unchanged_dfs = (
                [board.read(months).join(updates_df, "shipment_id", "left_anti")]
                if board.exists
                else []
            )
            board.replace(months, union_all([updates_df, *unchanged_dfs]), epoch=epoch)
        breached_df = board.read(months).filter("state = 'breached'")
        columns = (
            "shipment_id",
            "destination_site",
            "expected_arrival",
            "alert_at",
            "month",
        )
        self._table(ALERTS_TABLE).replace(months, breached_df.select(*columns))
