"""Breach and delay metrics by carrier, depot, week and trial."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
)

from vialtrace.anomalies import SEVERITIES
from vialtrace.functions.instants import hours_between, utc_date
from vialtrace.operators.effects import fit_ridge_effects
from vialtrace.operators.quantiles import exact_quantiles
from vialtrace.operators.trimming import trimmed_moments
from vialtrace.runtime import checkpoint

LANE_KEY = ["carrier", "origin_site"]

# One second. Delays have microsecond precision, so a bin holds at most a million distinct values.
DELAY_BIN_HOURS = 1 / 3600

TRAILING_WEEKS = 4
QUEUE_LENGTH = 5
OUTLIER_STDDEVS = 3
EFFECT_PENALTY = 10.0


def carrier_depot_scorecard(verdicts_df: DataFrame) -> DataFrame:
    """Compute breach rates and exact delay quantiles per lane, per carrier, per depot and overall.

    A null ``carrier`` or ``origin_site`` marks a subtotal.
    """
    metric_cols = ["is_breach", "severity", "delay_hours"]
    grouping_sets = expr(
        "stack(4, carrier, origin_site, carrier, NULL, NULL, origin_site, NULL, NULL)"
    )
    expanded_df = checkpoint(verdicts_df.select(*LANE_KEY, *metric_cols)).select(
        grouping_sets.alias(*LANE_KEY), *metric_cols
    )
    rates_df = expanded_df.groupBy(struct(*LANE_KEY).alias("level")).agg(
        count("*").alias("shipments"),
        count("is_breach").alias("judged"),
        count_if("is_breach").alias("breaches"),
        expr("count_if(severity = 'critical') AS critical_breaches"),
        expr("try_divide(count_if(is_breach), count(is_breach)) AS breach_rate"),
        expr("count_if(delay_hours > 0) / count(*) AS late_rate"),
    )
    quantiles = {"median_delay_hours": 0.5, "p95_delay_hours": 0.95}
    delays_df = exact_quantiles(
        expanded_df, LANE_KEY, "delay_hours", quantiles, DELAY_BIN_HOURS
    )
    joined_df = rates_df.join(delays_df.withColumn("level", struct(*LANE_KEY)), "level")
    return joined_df.select(*LANE_KEY, *rates_df.columns[1:], *quantiles)


def weekly_breach_trend(verdicts_df: DataFrame) -> DataFrame:
    """Compute each carrier's weekly and trailing breach rates by UTC arrival week, including empty weeks."""
    carrier_window = Window.partitionBy("carrier").orderBy("week_start")
    weekly_df = (
        verdicts_df.filter("is_breach IS NOT NULL")
        .groupBy(
            "carrier", trunc(utc_date("actual_arrival"), "week").alias("week_start")
        )
        .agg(count("*").alias("shipments"), count_if("is_breach").alias("breaches"))
        .withColumn(
            "days_to_next",
            datediff(lead("week_start").over(carrier_window), "week_start"),
        )
        .withColumn(
            "days_on", expr("explode(sequence(0, coalesce(days_to_next - 7, 0), 7))")
        )
        .selectExpr(
            "carrier",
            "date_add(week_start, days_on) AS week_start",
            "IF(days_on = 0, shipments, 0) AS shipments",
            "IF(days_on = 0, breaches, 0) AS breaches",
        )
    )
    trailing_window = carrier_window.rowsBetween(1 - TRAILING_WEEKS, Window.currentRow)
    return weekly_df.select(
        "*",
        try_divide("breaches", "shipments").alias("breach_rate"),
        try_divide(
            *(F.sum(c).over(trailing_window) for c in ("breaches", "shipments"))
        ).alias("trailing_rate"),
    )


def worst_breaches_per_trial(
    verdicts_df: DataFrame, top_n: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top N breaches per trial, ranked by severity, then duration, then excursion.

    Spark applies the limit in each task before the shuffle, so a large trial is never shuffled in full.
    """
    rank_window = Window.partitionBy("trial_id").orderBy(
        array_position(lit(list(SEVERITIES)), col("severity")).desc(),
        desc("breach_duration_minutes"),
        desc("max_excursion_c"),
        "shipment_id",
    )
    ranked_df = verdicts_df.filter("is_breach").select(
        "trial_id",
        row_number().over(rank_window).alias("queue_position"),
        "shipment_id",
        "carrier",
        "destination_site",
        "severity",
        "breach_duration_minutes",
        "max_excursion_c",
    )
    return ranked_df.filter(col("queue_position") <= top_n)


def transit_time_limits(shipments_df: DataFrame) -> DataFrame:
    """Compute each lane's transit time mean, standard deviation and upper limit, excluding outliers."""
    transit_times_df = shipments_df.select(
        *LANE_KEY, hours_between("ship_timestamp", "actual_arrival").alias("hours")
    )
    return trimmed_moments(
        transit_times_df, LANE_KEY, "hours", OUTLIER_STDDEVS
    ).selectExpr(
        *LANE_KEY,
        "total AS shipments",
        "dropped AS outliers",
        "passes AS rounds",
        "mean AS mean_hours",
        "stddev AS stddev_hours",
        f"mean + {OUTLIER_STDDEVS} * stddev AS upper_limit_hours",
    )


def delay_attribution(shipments_df: DataFrame) -> DataFrame:
    """Estimate the delay in hours due to each carrier, depot and destination site, controlling for the other two.

    The ridge penalty shrinks effects with few shipments towards zero, so one outlier can't dominate an estimate.
    """
    return fit_ridge_effects(
        shipments_df, "delay_hours", LANE_KEY, "destination_site", EFFECT_PENALTY
    ).selectExpr(
        "factor",
        "factor_value",
        "rows AS shipments",
        "overall_mean AS overall_mean_hours",
        "effect AS effect_hours",
    )
