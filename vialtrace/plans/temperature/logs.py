"""Reports on shipment temperature logs.

Each log is stored as an array in its shipment's row, so it never has to be shuffled. The ``with_``
functions add per-row aggregates of the log; the ``list_`` functions explode arrays into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    exists,
    exp,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    ln,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)

from vialtrace.functions.arrays import (
    map_adjacent_pairs,
    array_sum,
    find_equal_runs,
    bind_once,
)
from vialtrace.functions.cold_chain import excursion_degrees, excursion_runs
from vialtrace.functions.instants import (
    MICROS_PER_MINUTE,
    micros_between,
    minutes_between,
)
from vialtrace.functions.readings import (
    sort_by_time,
    sorted_valid_readings,
    has_out_of_range_reading,
    usable_readings,
)
from vialtrace.settings import DEFAULT_BREACH_MINUTES

# Activation energy divided by the gas constant; the conventional value for mean kinetic temperature.
ACTIVATION_TEMPERATURE_KELVIN = 10_000
ZERO_CELSIUS_KELVIN = 273.15

# Loggers sample every 45 minutes, so a gap above this threshold means that readings are missing.
MAX_READING_GAP_MINUTES = 90
STUCK_SENSOR_MIN_READINGS = 8

# KLL sketch size. At this size, the rank error is below 0.04% with 99% confidence.
SKETCH_SIZE = 8192
# Number of buckets that each group's sketches are partially merged into before the final merge.
SKETCH_MERGE_GROUPS = 256


def list_readings(shipments: DataFrame) -> DataFrame:
    """Return one row per valid reading, numbered in time order, with its excursion direction and magnitude."""
    readings = shipments.select(
        "shipment_id",
        "min_c",
        "max_c",
        posexplode(sorted_valid_readings(col("temperature_log"))).alias(
            "position", "reading"
        ),
    )
    temp_c = col("reading.temp_c")
    min_c = col("min_c")
    max_c = col("max_c")
    excursion_c = when(min_c.isNotNull(), excursion_degrees(temp_c, min_c, max_c))
    return readings.select(
        "shipment_id",
        (col("position") + 1).alias("seq"),
        col("reading.timestamp").alias("reading_at"),
        temp_c.alias("temp_c"),
        when(temp_c < min_c, "below")
        .when(excursion_c > 0, "above")
        .when(excursion_c == 0, "inside")
        .alias("side"),
        excursion_c.alias("excursion_c"),
    )


def _posexplode_computed(
    df: DataFrame, array_column: str, element_column: str
) -> DataFrame:
    """Explode a computed array into one row per element, with its ``position``.

    Uses an outer explode because, for a plain one, Spark infers a size filter that recomputes the array.
    """
    return df.select(
        "*", posexplode_outer(array_column).alias("position", element_column)
    ).filter("position IS NOT NULL")


def with_runs(shipments: DataFrame) -> DataFrame:
    """Add ``runs``, an array of all the log's runs of consecutive out-of-range readings."""
    runs = excursion_runs(col("temperature_log"), col("min_c"), col("max_c"))
    return shipments.withColumn("runs", runs)


def list_runs(
    shipments: DataFrame, breach_minutes: float = DEFAULT_BREACH_MINUTES
) -> DataFrame:
    """Return one row per excursion run from :func:`with_runs`, including single-reading runs."""
    return (
        _posexplode_computed(shipments, "runs", "run")
        .select(
            "shipment_id",
            (col("position") + 1).alias("run_no"),
            "run.*",
            (col("run.duration_minutes") >= breach_minutes).alias("is_sustained"),
        )
        .withColumnRenamed("peak_c", "max_excursion_c")
    )


def _mean_kinetic_temperature_c(temperatures: Column) -> Column:
    """Compute the constant temperature that gives the same mean degradation rate as ``temperatures``."""

    def reaction_rate(temp_c: Column) -> Column:
        return exp(
            try_divide(
                lit(-ACTIVATION_TEMPERATURE_KELVIN), temp_c + ZERO_CELSIUS_KELVIN
            )
        )

    mean_rate = array_sum(temperatures, reaction_rate) / array_size(temperatures)
    return (
        try_divide(lit(-ACTIVATION_TEMPERATURE_KELVIN), ln(mean_rate))
        - ZERO_CELSIUS_KELVIN
    )


def with_thermal_exposure(shipments: DataFrame) -> DataFrame:
    """Add ``exposure``: the time spent out of range and the mean kinetic temperature.

    Each reading is assumed to hold until the next. The column is null if there is no range or no valid reading.
    """
    min_c, max_c = col("min_c"), col("max_c")

    def to_excursion_interval(reading: Column, next_reading: Column) -> Column:
        """Return the direction, magnitude and duration of a reading's excursion, or null if it is in range."""
        temp_c = reading["temp_c"]
        interval = struct(
            (temp_c < min_c).alias("is_below"),
            excursion_degrees(temp_c, min_c, max_c).alias("degrees"),
            minutes_between(reading["timestamp"], next_reading["timestamp"]).alias(
                "minutes"
            ),
        )
        return when(~temp_c.between(min_c, max_c), interval)

    def summarize(readings: Column, intervals: Column) -> Column:
        return struct(
            array_size(readings).cast("long").alias("readings"),
            array_sum(F.filter(intervals, lambda x: x["is_below"])["minutes"]).alias(
                "minutes_below"
            ),
            array_sum(F.filter(intervals, lambda x: ~x["is_below"])["minutes"]).alias(
                "minutes_above"
            ),
            array_sum(intervals, lambda x: x["degrees"] * x["minutes"]).alias(
                "degree_minutes"
            ),
            _mean_kinetic_temperature_c(readings["temp_c"]).alias("mean_kinetic_c"),
        )

    def compute_exposure(readings: Column) -> Column:
        excursions = F.filter(
            map_adjacent_pairs(sort_by_time(readings), to_excursion_interval),
            lambda x: x.isNotNull(),
        )
        intervals = when(
            has_out_of_range_reading(readings, min_c, max_c), excursions
        ).otherwise(array())
        return when(
            array_size(readings) > 0,
            bind_once(intervals, lambda bound: summarize(readings, bound)),
        )

    exposure = bind_once(usable_readings(col("temperature_log")), compute_exposure)
    return shipments.withColumn("exposure", when(min_c.isNotNull(), exposure))


def with_log_integrity(shipments: DataFrame) -> DataFrame:
    """Add ``integrity``: completeness and ordering metrics for the log. A null log is treated as empty."""
    shipped_at = col("ship_timestamp")
    arrived_at = col("actual_arrival")
    log = coalesce("temperature_log", array())

    def build_metrics(timestamps: Column, longest_gap: Column) -> Column:
        usable_count = array_size(timestamps)
        out_of_order = array_remove(
            map_adjacent_pairs(timestamps, lambda prev, curr: curr < prev), False
        )
        return struct(
            usable_count.alias("usable_readings"),
            (array_size(log) - usable_count).alias("unusable_entries"),
            array_size(out_of_order).alias("out_of_order"),
            (usable_count - array_size(array_distinct(timestamps))).alias(
                "repeated_times"
            ),
            longest_gap.alias("longest_gap_minutes"),
            (longest_gap > MAX_READING_GAP_MINUTES).alias("has_blind_spot"),
        )

    def compute_integrity(timestamps: Column) -> Column:
        in_transit = F.filter(timestamps, lambda ts: ts.between(shipped_at, arrived_at))
        gaps = map_adjacent_pairs(
            sort_array(concat(array(shipped_at, arrived_at), in_transit)),
            micros_between,
        )
        return bind_once(
            array_max(gaps) / MICROS_PER_MINUTE,
            lambda longest_gap: build_metrics(timestamps, longest_gap),
        )

    return shipments.withColumn(
        "integrity", bind_once(usable_readings(log)["timestamp"], compute_integrity)
    )


def with_stuck_spells(
    shipments: DataFrame, min_readings: int = STUCK_SENSOR_MIN_READINGS
) -> DataFrame:
    """Add ``stuck_spells``, the runs of at least ``min_readings`` consecutive readings with the same value."""
    if min_readings < 2:
        raise ValueError(f"min_readings must be at least 2, not {min_readings}")

    def find_stuck_periods(readings: Column) -> Column:
        def summarize_run(run: Column) -> Column:
            start, length = run["start"], run["length"]
            first = get(readings, start)
            last = get(readings, start + length - 1)
            return struct(
                (start + 1).alias("first_seq"),
                length.cast("long").alias("readings"),
                first["temp_c"].alias("temp_c"),
                first["timestamp"].alias("stuck_from"),
                last["timestamp"].alias("stuck_until"),
            )

        # Cheap pre-check that rules out most logs: any long enough run contains one of the sampled pairs.
        sample_indices = sequence(lit(0), array_size(readings), lit(min_readings - 1))
        has_repeat = exists(
            sample_indices,
            lambda i: get(readings, i)["temp_c"] == get(readings, i + 1)["temp_c"],
        )
        long_runs = F.filter(
            find_equal_runs(readings["temp_c"]),
            lambda run: run["length"] >= min_readings,
        )
        return when(has_repeat, transform(long_runs, summarize_run))

    return shipments.withColumn(
        "stuck_spells",
        bind_once(sorted_valid_readings(col("temperature_log")), find_stuck_periods),
    )


def list_stuck_sensor_periods(shipments: DataFrame) -> DataFrame:
    """Return one row per period from :func:`with_stuck_spells`. One that ``looks_in_range`` could mask a breach."""
    return _posexplode_computed(shipments, "stuck_spells", "spell").selectExpr(
        "shipment_id",
        "spell.*",
        "spell.temp_c BETWEEN min_c AND max_c AS looks_in_range",
    )


def estimate_temperature_quantiles(shipments: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of all readings, by carrier and required range.

    Each task aggregates its readings into a bounded-size KLL sketch, and only the sketches are shuffled.
    They are merged in two stages, since there are few groups and a large scan has very many tasks.
    """
    group_keys = ["carrier", "min_c", "max_c"]
    return (
        shipments.filter("min_c IS NOT NULL")
        .select(*group_keys, inline("temperature_log"))
        .filter("timestamp IS NOT NULL AND temp_c IS NOT NULL")
        .withColumn("merger", pmod(spark_partition_id(), lit(SKETCH_MERGE_GROUPS)))
        .groupBy(*group_keys, "merger")
        .agg(
            count("*").alias("readings"),
            kll_sketch_agg_double("temp_c", SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("readings").alias("readings"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
        .withColumn(
            "found", kll_sketch_get_quantile_double("sketch", lit([0.01, 0.5, 0.99]))
        )
        .selectExpr(
            *group_keys,
            "readings",
            "found[0] AS p01_c",
            "found[1] AS p50_c",
            "found[2] AS p99_c",
        )
    )
