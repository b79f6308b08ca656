"""Column expressions for temperature logs, which are arrays of ``(timestamp, temp_c)`` structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    get,
    sort_array,
    struct,
    transform,
    when,
)

from vialtrace.functions.arrays import bind_once

# Readings outside these bounds (degrees Celsius) indicate a sensor fault rather than a real excursion.
PLAUSIBLE_MIN_C = -50.0
PLAUSIBLE_MAX_C = 50.0


def is_plausible(temp_c: Column) -> Column:
    """Check whether a temperature is in the plausible sensor range. Returns false for NaN and null for null."""
    return temp_c.between(PLAUSIBLE_MIN_C, PLAUSIBLE_MAX_C)


def has_out_of_range_reading(
    log: Column, min_c: Column | float, max_c: Column | float
) -> Column:
    """Check whether any temperature is NaN or out of bounds. Returns null if the log has no temperatures.

    Only ``temp_c`` is accessed, so nested column pruning can skip the timestamps in a Parquet scan.
    """
    temperatures = log["temp_c"]
    return (array_min(temperatures) < min_c) | (array_max(temperatures) > max_c)


def has_implausible_reading(log: Column) -> Column:
    """Check whether the log contains a temperature that indicates a sensor fault."""
    return has_out_of_range_reading(log, PLAUSIBLE_MIN_C, PLAUSIBLE_MAX_C)


def usable_readings(log: Column) -> Column:
    """Drop readings with a null timestamp or temperature, preserving order."""
    return F.filter(
        log,
        lambda reading: reading["timestamp"].isNotNull()
        & reading["temp_c"].isNotNull(),
    )


def sort_by_time(readings: Column) -> Column:
    """Stable-sort non-null readings by timestamp. Most logs are already sorted and are returned as is."""

    def stable_sort(arr: Column) -> Column:
        timestamps = arr["timestamp"]
        sort_keys = transform(
            timestamps, lambda ts, i: struct(ts.alias("time"), i.alias("at"))
        )
        sorted_readings = transform(sort_array(sort_keys), lambda key: arr[key["at"]])
        return when(sort_array(timestamps) == timestamps, arr).otherwise(
            sorted_readings
        )

    return bind_once(readings, stable_sort)


def sorted_valid_readings(log: Column) -> Column:
    """Return the readings that have both a timestamp and a temperature, sorted by timestamp."""
    return sort_by_time(usable_readings(log))


def range_bounds(required_range: Column) -> tuple[Column, Column]:
    """Return the range's bounds in stored order. Both are null unless it holds exactly two finite numbers."""
    lower = get(required_range, 0)
    upper = get(required_range, 1)
    infinity = float("inf")
    is_well_formed = (
        (array_size(required_range) == 2)
        & (F.abs(lower) < infinity)
        & (F.abs(upper) < infinity)
    )
    return when(is_well_formed, lower), when(is_well_formed, upper)
