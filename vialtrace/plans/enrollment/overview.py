"""Site and trial status summaries, computed from the verdicts of current records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lower,
    trim,
    try_divide,
    when,
)

from vialtrace.functions.enrollment import is_behind
from vialtrace.operators.series import with_row_number
from vialtrace.operators.unions import union_all


def trial_enrollment_rollup(site_verdicts_df: DataFrame) -> DataFrame:
    """Sum targets and projections by trial and country. A null ``country_key`` marks a trial's total."""
    sites_df = site_verdicts_df.filter("status IS NOT NULL").withColumn(
        "country_key", lower(trim("country"))
    )
    return (
        sites_df.groupingSets(
            [["trial_id", "country_key"], ["trial_id"]], "trial_id", "country_key"
        )
        .agg(
            count("*").alias("sites"),
            count_if(is_behind(col("status"))).alias("sites_behind"),
            F.sum("enrollment_target").alias("target"),
            F.sum("enrollment_actual").alias("enrolled"),
            F.sum("projected_final").alias("projected"),
        )
        .withColumn("coverage", try_divide("projected", "target"))
    )


def site_risk_scorecard(
    site_verdicts_df: DataFrame,
    shipment_verdicts_df: DataFrame,
    dose_verdicts_df: DataFrame,
) -> DataFrame:
    """Return one row per site with the results of all three detectors, ranked within its trial.

    ``signals`` counts how many of these apply: the site is behind on enrollment, had a critical breach, or had
    a critical deviation. Ties are broken by total breaches and deviations, highest first.
    """
    site_keys = ["site_id", "trial_id"]
    shipments_df = shipment_verdicts_df.withColumnRenamed("destination_site", "site_id")
    event_dfs = [
        shipments_df.selectExpr(*site_keys, "1 AS shipment", "is_breach", "severity"),
        dose_verdicts_df.selectExpr(
            *site_keys, "1 AS dose", "is_deviation", "severity"
        ),
    ]
    site_metrics_df = (
        union_all(event_dfs)
        .groupBy(*site_keys)
        .agg(
            count("shipment").alias("shipments"),
            count_if("is_breach").alias("breaches"),
            count("dose").alias("doses"),
            count_if("is_deviation").alias("deviations"),
            expr("max(IF(is_breach AND severity = 'critical', 1, 0)) AS breach_signal"),
            expr(
                "max(IF(is_deviation AND severity = 'critical', 1, 0)) AS deviation_signal"
            ),
        )
    )
    pace_signal = when(is_behind(col("status")), 1).otherwise(0)
    scorecard_df = (
        site_verdicts_df.select(*site_keys, "status", "risk_score")
        .join(site_metrics_df, site_keys, "left")
        .fillna(0, site_metrics_df.columns[len(site_keys) :])
        .withColumn(
            "signals", pace_signal + col("breach_signal") + col("deviation_signal")
        )
        .drop("breach_signal", "deviation_signal")
    )
    rank_order = [
        desc("signals"),
        (col("breaches") + col("deviations")).desc(),
        "site_id",
    ]
    ranked_df = with_row_number(scorecard_df, ["trial_id"], rank_order, "trial_rank")
    return ranked_df.withColumn("trial_rank", col("trial_rank").cast("int"))
