"""Deviation metrics by patient, site and trial, computed from the verdicts of current doses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    struct,
    trunc,
    when,
    xxhash64,
)

from vialtrace.operators.joins import salted_join
from vialtrace.operators.series import find_state_runs
from vialtrace.runtime import checkpoint

# Minimum sample size for comparing a site with its peers, and the z-score threshold for a one-sided p < 0.001.
OUTLIER_MIN_DOSES = 10
OUTLIER_Z_SCORE = 3.09

# HyperLogLog sketches use 2 ** 14 buckets, which gives a standard error of 0.8%.
SKETCH_PRECISION = 14


def site_flag_accuracy(verdicts_df: DataFrame) -> DataFrame:
    """Compute the rates at which each site flagged out-of-window doses and in-window doses."""
    counts_df = verdicts_df.groupBy("trial_id", "site_id").agg(
        count("*").alias("doses"),
        expr("count_if(source = 'both') AS both_signals"),
        expr("count_if(source = 'date_window') AS date_only"),
        expr("count_if(source = 'flag') AS flag_only"),
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(both_signals, both_signals + date_only) AS reported_rate",
        "try_divide(flag_only, doses - both_signals - date_only) AS overflag_rate",
    )


def patient_deviation_streaks(verdicts_df: DataFrame) -> DataFrame:
    """Compute each patient's adherence rate, longest deviation streak and current deviation streak.

    Doses whose patient ID contains no site are excluded, since a placeholder ID would be treated as one patient.
    """
    patient_keys = ["trial_id", "patient_id"]
    order_cols = ["scheduled_date", "event_id"]
    runs_df = find_state_runs(
        verdicts_df.filter("site_id IS NOT NULL").select(
            *patient_keys, *order_cols, "is_deviation"
        ),
        keys=patient_keys,
        order=order_cols,
        state="is_deviation",
        measures={
            "streak_start": (F.min, "scheduled_date"),
            "streak_end": (F.max, "scheduled_date"),
        },
    )
    deviation_count = when(col("is_deviation"), col("length")).otherwise(0)
    streak = struct(
        "length", (-col("run_order")).alias("earliness"), "streak_start", "streak_end"
    )
    patients_df = runs_df.groupBy(*patient_keys).agg(
        F.sum("length").alias("doses"),
        F.sum(deviation_count).alias("deviations"),
        F.max(when(col("is_deviation"), streak)).alias("longest"),
        max_by(deviation_count, "run_order").alias("open_streak"),
    )
    return patients_df.selectExpr(
        *patient_keys,
        "doses",
        "deviations",
        "(doses - deviations) / doses AS adherence",
        "coalesce(longest.length, 0) AS longest_streak",
        "longest.streak_start",
        "longest.streak_end",
        "open_streak",
    )


def site_deviation_outliers(verdicts_df: DataFrame) -> DataFrame:
    """Return sites whose deviation rate is significantly higher than that of the other sites in their trial."""
    site_counts_df = checkpoint(
        verdicts_df.filter("site_id IS NOT NULL")
        .groupBy("trial_id", "site_id")
        .agg(count("*").alias("doses"), count_if("is_deviation").alias("deviations"))
    )
    trial_counts_df = site_counts_df.groupBy("trial_id").agg(
        F.sum("doses").alias("trial_doses"),
        F.sum("deviations").alias("trial_deviations"),
    )
    peer_rate = expr("try_divide(trial_deviations - deviations, trial_doses - doses)")
    z_score = expr(
        "try_divide(deviations - doses * peer_rate, sqrt(doses * peer_rate * (1 - peer_rate)))"
    )
    return (
        salted_join(
            site_counts_df.filter(col("doses") >= OUTLIER_MIN_DOSES),
            trial_counts_df,
            ["trial_id"],
        )
        .select(*site_counts_df.columns, peer_rate.alias("peer_rate"))
        .withColumn("z_score", z_score)
        .filter(col("z_score") > OUTLIER_Z_SCORE)
    )


def estimate_distinct_patients(verdicts_df: DataFrame) -> DataFrame:
    """Estimate distinct counts of dosed patients and patients with deviations by trial and month, with totals.

    Rollup totals have null grouping keys and merge the monthly HyperLogLog sketches to avoid double counting.
    """
    # Hash the ID because the sketch ignores empty strings, which the audit accepts as valid IDs.
    patient_hash = xxhash64("patient_id")
    deviating_patient_hash = when(col("is_deviation"), patient_hash)
    monthly_df = verdicts_df.groupBy(
        "trial_id", trunc("actual_date", "month").alias("dose_month")
    ).agg(
        count("*").alias("doses"),
        hll_sketch_agg(patient_hash, SKETCH_PRECISION).alias("patients"),
        hll_sketch_agg(deviating_patient_hash, SKETCH_PRECISION).alias(
            "deviating_patients"
        ),
    )

    def estimate_cardinality(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)

    return monthly_df.rollup("trial_id", "dose_month").agg(
        F.sum("doses").alias("doses"),
        estimate_cardinality("patients"),
        estimate_cardinality("deviating_patients"),
    )
