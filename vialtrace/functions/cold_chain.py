"""Cold-chain breach detection: a shipment is in breach if it stays out of range for a minimum duration.

A *run* is a maximal sequence of consecutive out-of-range readings. Its duration is measured from the
first reading to the last, so a single-reading spike has zero duration and is never a breach.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    coalesce,
    element_at,
    get,
    isnan,
    lit,
    struct,
    transform,
    when,
)

from vialtrace.functions.arrays import bind_once, find_runs_where
from vialtrace.functions.instants import minutes_between
from vialtrace.functions.readings import sorted_valid_readings, has_out_of_range_reading
from vialtrace.settings import DEFAULT_BREACH_MINUTES

# Severity levels above "medium", most severe first: (level, duration threshold as a multiple of
# breach_minutes, excursion threshold in degrees Celsius). A breach only needs to meet one threshold.
BREACH_SEVERITY_THRESHOLDS = (("critical", 2.0, 5.0), ("high", 1.5, 3.0))


def excursion_degrees(temp_c: Column, min_c: Column, max_c: Column) -> Column:
    """Return how many degrees a reading is outside the range. Bounds are inclusive, and NaN returns 0."""
    is_above_max = (temp_c > max_c) & ~isnan(temp_c)
    return (
        when(temp_c < min_c, min_c - temp_c)
        .when(is_above_max, temp_c - max_c)
        .otherwise(0.0)
    )


def excursion_runs(log: Column, min_c: Column, max_c: Column) -> Column:
    """Return a log's runs in time order, as ``(run_start, run_end, duration_minutes, readings, peak_c)``.

    Returns null and skips the sort if all readings are in range or the range is null.
    """

    def to_excursion(temp_c: Column) -> Column:
        return excursion_degrees(temp_c, min_c, max_c)

    def summarize_run(run: Column) -> Column:
        start_ts = run[0]["timestamp"]
        end_ts = element_at(run, -1)["timestamp"]
        return struct(
            start_ts.alias("run_start"),
            end_ts.alias("run_end"),
            minutes_between(start_ts, end_ts).alias("duration_minutes"),
            array_size(run).cast("long").alias("readings"),
            array_max(transform(run["temp_c"], to_excursion)).alias("peak_c"),
        )

    def is_out_of_range(reading: Column) -> Column:
        return ~reading["temp_c"].between(min_c, max_c) & ~isnan(reading["temp_c"])

    runs = transform(
        find_runs_where(sorted_valid_readings(log), is_out_of_range), summarize_run
    )
    return when(has_out_of_range_reading(log, min_c, max_c), runs)


def longest_run(runs: Column) -> Column:
    """Return the longest run from :func:`excursion_runs`, or null if there is none. Ties go to the earliest."""

    def select_longest(arr: Column) -> Column:
        durations = arr["duration_minutes"]
        return get(
            arr, (array_position(durations, array_max(durations)) - 1).cast("int")
        )

    return bind_once(runs, select_longest)


def breach_severity(
    minutes: Column, peak_c: Column, breach_minutes: Column | float
) -> Column:
    """Classify a run's severity as ``none``, ``medium``, ``high`` or ``critical``."""
    severity = when(minutes < breach_minutes, "none")
    for level, duration_factor, threshold_c in BREACH_SEVERITY_THRESHOLDS:
        severity = severity.when(
            (minutes >= breach_minutes * duration_factor) | (peak_c >= threshold_c),
            level,
        )
    return severity.otherwise("medium")


def breach_verdict_columns(
    run: Column, breach_minutes: float = DEFAULT_BREACH_MINUTES
) -> dict[str, Column]:
    """Build the unrounded verdict columns from a shipment's longest run (null if it had no runs).

    The duration is always reported. The peak excursion and the start and end times are only set for breaches.
    """
    if breach_minutes <= 0:
        raise ValueError(f"breach_minutes must be positive, not {breach_minutes}")
    minutes = coalesce(run["duration_minutes"], lit(0.0))
    is_breach = minutes >= breach_minutes
    return {
        "is_breach": is_breach,
        "breach_duration_minutes": minutes,
        "max_excursion_c": when(is_breach, run["peak_c"]).otherwise(0.0),
        "severity": breach_severity(minutes, run["peak_c"], breach_minutes),
        "breach_start": when(is_breach, run["run_start"]),
        "breach_end": when(is_breach, run["run_end"]),
    }
