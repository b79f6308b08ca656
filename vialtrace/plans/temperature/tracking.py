"""Batch reports on tracker messages, which can be heavily skewed towards a single shipment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    sequence,
    shiftright,
    struct,
    transform,
    unix_micros,
    when,
)

from vialtrace.functions.arrays import find_equal_runs, bind_once
from vialtrace.functions.cold_chain import breach_verdict_columns, excursion_degrees
from vialtrace.functions.instants import (
    MICROS_PER_MINUTE,
    hours_between,
    minutes_between,
)
from vialtrace.functions.readings import is_plausible, sorted_valid_readings
from vialtrace.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from vialtrace.operators.series import find_state_runs
from vialtrace.runtime import checkpoint
from vialtrace.settings import DEFAULT_BREACH_MINUTES
from vialtrace.trackers import MAX_DELAY_HOURS, get_valid_readings

# Maximum time difference between a tracker reading and the log reading it is matched to.
MATCH_TOLERANCE_MICROS = 10 * MICROS_PER_MINUTE

# A tracker is a heavy hitter if it sends at least this share of all messages.
HEAVY_HITTER_SHARE = 0.001


def tracker_cold_chain(
    messages: DataFrame,
    shipments: DataFrame,
    breach_minutes: float = DEFAULT_BREACH_MINUTES,
) -> DataFrame:
    """Compute each current shipment's unrounded cold-chain verdict from its tracker instead of its log."""
    ranges = shipments.filter("min_c IS NOT NULL").select(
        "shipment_id", "min_c", "max_c"
    )
    excursion_c = excursion_degrees(col("temp_c"), col("min_c"), col("max_c"))
    hot_keys = find_hot_keys(messages, ["shipment_id"])
    readings = salted_join(
        get_valid_readings(messages), ranges, ["shipment_id"], hot=hot_keys
    ).select(
        "shipment_id",
        "measured_at",
        "reading_id",
        excursion_c.alias("degrees"),
        (excursion_c > 0).alias("is_out"),
    )
    runs = find_state_runs(
        readings,
        keys=["shipment_id"],
        order=["measured_at", "reading_id"],
        state="is_out",
        measures={
            "run_start": (F.min, "measured_at"),
            "run_end": (F.max, "measured_at"),
            "peak_c": (F.max, "degrees"),
        },
    )
    candidate_run = struct(
        minutes_between("run_start", "run_end").alias("duration_minutes"),
        (-col("run_order")).alias("earliness"),
        "run_start",
        "run_end",
        "peak_c",
    )
    longest_runs = runs.groupBy("shipment_id").agg(
        F.sum("length").alias("readings"),
        F.max(when(col("is_out"), candidate_run)).alias("run"),
    )
    return longest_runs.withColumns(
        breach_verdict_columns(col("run"), breach_minutes)
    ).drop("run")


def tracker_breach_coverage(
    tracker_verdicts: DataFrame, log_verdicts: DataFrame
) -> DataFrame:
    """Return the tracked shipments with a breach, and whether the tracker, the log or both detected it.

    ``hours_before_arrival`` is measured from the start of the tracker's breach, so it is the maximum lead time.
    """
    tracker_df = tracker_verdicts.selectExpr(
        "shipment_id", "severity AS tracker_severity", "breach_start"
    )
    log_df = log_verdicts.selectExpr(
        "shipment_id", "carrier", "severity AS log_severity", "actual_arrival"
    )
    has_tracker_breach = col("tracker_severity") != "none"
    has_log_breach = col("log_severity") != "none"
    breached = tracker_df.join(log_df, "shipment_id").filter(
        has_tracker_breach | has_log_breach
    )
    return breached.select(
        "shipment_id",
        "carrier",
        when(~has_tracker_breach, "log_only")
        .when(~has_log_breach, "tracker_only")
        .otherwise("both")
        .alias("seen_by"),
        "log_severity",
        "tracker_severity",
        hours_between("breach_start", "actual_arrival").alias("hours_before_arrival"),
    )


def _match_intervals(log: Column) -> Column:
    """Return the interval in which each log reading is the nearest match within the tolerance.

    Intervals run from ``first`` to ``last`` in epoch microseconds and don't overlap. A midpoint between two
    readings belongs to the earlier one. Readings are deduplicated by timestamp, keeping the first.
    """

    def deduplicate_by_timestamp(readings: Column) -> Column:
        return transform(
            find_equal_runs(readings["timestamp"])["start"], lambda i: get(readings, i)
        )

    def build_intervals(readings: Column) -> Column:
        def to_interval(reading: Column, index: Column) -> Column:
            prev_ts, ts, next_ts = (
                unix_micros(get(readings, index + offset)["timestamp"])
                for offset in (-1, 0, 1)
            )
            return struct(
                greatest(
                    ts - MATCH_TOLERANCE_MICROS, shiftright(prev_ts + ts, 1) + 1
                ).alias("first"),
                least(ts + MATCH_TOLERANCE_MICROS, shiftright(ts + next_ts, 1)).alias(
                    "last"
                ),
                reading["temp_c"].alias("log_c"),
            )

        return transform(readings, to_interval)

    return bind_once(
        bind_once(sorted_valid_readings(log), deduplicate_by_timestamp), build_intervals
    )


def _time_bucket(micros_column: str) -> Column:
    """Assign a time bucket. Buckets are as wide as the widest match interval, so an interval spans at most two."""
    return floor(col(micros_column) / (2 * MATCH_TOLERANCE_MICROS))


def tracker_log_agreement(messages: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compare each current shipment's tracker readings with the nearest readings in its log.

    The join key is the shipment and time bucket, so a long series is spread over many tasks. Each
    tracker reading matches at most one log reading.
    """
    tracked_ids = broadcast_if_small(messages.select("shipment_id").distinct())
    logs = checkpoint(
        shipments.join(tracked_ids, "shipment_id", "left_semi").select(
            "shipment_id", _match_intervals(col("temperature_log")).alias("catchments")
        )
    )
    intervals = logs.select("shipment_id", inline("catchments")).withColumn(
        "bucket", explode(sequence(_time_bucket("first"), _time_bucket("last")))
    )

    def with_time_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("time", unix_micros("measured_at")).withColumn(
            "bucket", _time_bucket("time")
        )

    join_keys = ["shipment_id", "bucket"]
    hot_keys = find_hot_keys(with_time_bucket(messages), join_keys)
    in_interval = expr("time BETWEEN first AND last")
    abs_diff = F.abs(col("temp_c") - col("log_c"))
    return (
        salted_join(
            with_time_bucket(get_valid_readings(messages)),
            intervals,
            join_keys,
            "left",
            hot_keys,
            where=in_interval,
        )
        .groupBy("shipment_id")
        .agg(
            count("*").alias("readings"),
            count("log_c").alias("pairs"),
            expr("avg(temp_c) FILTER (WHERE log_c IS NOT NULL) AS mean_tracker_c"),
            avg("log_c").alias("mean_log_c"),
            avg(abs_diff).alias("mean_abs_diff_c"),
            F.max(abs_diff).alias("max_abs_diff_c"),
        )
        .join(logs.select("shipment_id"), "shipment_id")
    )


def tracker_health(messages: DataFrame) -> DataFrame:
    """Count each shipment's distinct tracker messages by type of fault.

    At least one message is assumed to arrive promptly, so ``least_delay_minutes`` approximates the clock
    skew: how far the tracker's clock is behind the gateway's.
    """
    delay_minutes = minutes_between("measured_at", "received_at")
    distinct_messages = (
        messages.filter("shipment_id IS NOT NULL").groupBy(*messages.columns).count()
    )
    return distinct_messages.groupBy("shipment_id").agg(
        count("*").alias("messages"),
        F.sum(col("count") - 1).alias("extra_copies"),
        count_if(~is_plausible(col("temp_c")).eqNullSafe(True)).alias("faulty"),
        count_if(delay_minutes.isNull()).alias("untimed"),
        count_if(delay_minutes < 0).alias("from_the_future"),
        count_if(delay_minutes > MAX_DELAY_HOURS * 60).alias("too_late"),
        F.min(delay_minutes).alias("least_delay_minutes"),
    )


def find_heavy_hitter_trackers(
    messages: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the shipments that send at least ``min_share`` of all messages, counting duplicate and faulty ones.

    Partial aggregation reduces a hot key to one row per task, so exact counts cost no more than a sketch.
    """
    return (
        messages.filter("shipment_id IS NOT NULL")
        .groupBy("shipment_id")
        .agg(count("*").alias("messages"))
        .withColumn("total_messages", messages.agg(count("shipment_id")).scalar())
        .filter(col("messages") / col("total_messages") >= min_share)
    )
