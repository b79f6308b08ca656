"""Evaluate the detectors against ground-truth labels, at their configured and alternative thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from vialtrace.anomalies import Detector
from vialtrace.functions.cold_chain import breach_severity
from vialtrace.functions.dosing import deviation_severity
from vialtrace.operators.scoring import confusion_matrix, sweep_threshold

BREACH_MINUTES_GRID = (15, 30, 45, 60, 90, 120, 180)
WINDOW_DAYS_GRID = (0, 1, 2, 3, 5, 7, 14)


def detection_score(
    detector: Detector, verdicts_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Compute the detector's confusion matrix over labelled records.

    True anomalies with no verdict, such as quarantined records, are counted separately from false negatives.
    """
    cases_df = labels_df.join(verdicts_df, detector.feed.id_column, "left")
    return confusion_matrix(
        cases_df, detector.is_anomaly(), col(detector.feed.anomaly_label)
    )


def breach_threshold_sweep(
    verdicts_df: DataFrame,
    labels_df: DataFrame,
    thresholds: Sequence[int] = BREACH_MINUTES_GRID,
) -> DataFrame:
    """Count the breaches each threshold would raise, reusing the stored longest run to avoid reading the logs."""
    cases_df = (
        verdicts_df.filter("min_c IS NOT NULL")
        .join(labels_df, "shipment_id", "left")
        .selectExpr(
            "coalesce(longest_run.duration_minutes, 0) AS minutes",
            "longest_run.peak_c",
            "cold_chain_breach AS truth",
            "1L AS cases",
        )
    )
    severity_fn = partial(breach_severity, col("minutes"), col("peak_c"))
    return sweep_threshold(
        cases_df, "threshold_minutes", thresholds, severity_fn, total="breaches"
    )


def dosing_window_sweep(
    doses_df: DataFrame, labels_df: DataFrame, windows: Sequence[int] = WINDOW_DAYS_GRID
) -> DataFrame:
    """Count the deviations each dosing window would raise among current doses."""
    case_counts_df = (
        doses_df.join(labels_df, "event_id", "left")
        .groupBy(
            F.abs(datediff("actual_date", "scheduled_date")).alias("days_off"),
            col("protocol_deviation_flag").alias("flagged"),
            col("deviation").alias("truth"),
        )
        .agg(count("*").alias("cases"))
    )
    severity_fn = partial(deviation_severity, col("days_off"), col("flagged"))
    return sweep_threshold(
        case_counts_df, "window_days", windows, severity_fn, total="deviations"
    )
