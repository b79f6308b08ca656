"""Evaluate rule or model predictions against ground-truth labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

# Scores are rounded to this many decimals before ranking, which limits the window to 10,001 rows per group.
SCORE_DECIMALS = 4


def confusion_matrix(df: DataFrame, prediction: Column, label: Column) -> DataFrame:
    """Return one row with ``tp``, ``fp``, ``fn``, ``tn``, ``unjudged_positives``, ``recall`` and ``precision``.

    Rows with a null ``prediction`` are excluded from the matrix; those with a true ``label`` are counted
    in ``unjudged_positives``. A rate is null if its denominator is 0.
    """
    counts = df.select(prediction.alias("flagged"), label.alias("truth")).selectExpr(
        "count_if(flagged AND truth) AS tp",
        "count_if(flagged AND NOT truth) AS fp",
        "count_if(NOT flagged AND truth) AS fn",
        "count_if(NOT flagged AND NOT truth) AS tn",
        "count_if(flagged IS NULL AND truth) AS unjudged_positives",
    )
    return counts.selectExpr(
        "*", "try_divide(tp, tp + fn) AS recall", "try_divide(tp, tp + fp) AS precision"
    )


def sweep_threshold(
    case_counts: DataFrame,
    threshold_column: str,
    thresholds: Sequence[int],
    severity_fn: Callable[[Column], Column],
    total: str,
) -> DataFrame:
    """Classify the same cases at each threshold. Returns one row per threshold, even for empty input.

    Args:
        case_counts: Groups of cases that are classified identically, with their count in ``cases`` and
            their ground-truth label, if any, in ``truth``.
        severity_fn: Returns a group's severity for a given threshold.
        total: Name of the output column for the total anomaly count.
    """
    exploded_thresholds = explode(lit(list(thresholds))).alias(threshold_column)
    classified = case_counts.select("*", exploded_thresholds).select(
        threshold_column,
        "cases",
        "truth",
        severity_fn(col(threshold_column)).alias("severity"),
    )
    placeholders = case_counts.sparkSession.range(0, 1, 1, 1).select(
        exploded_thresholds
    )
    conditions = {
        total: "severity != 'none'",
        "medium": "severity = 'medium'",
        "high": "severity = 'high'",
        "critical": "severity = 'critical'",
        "tp": "severity != 'none' AND truth",
        "fp": "severity != 'none' AND NOT truth",
        "fn": "severity = 'none' AND truth",
    }
    return (
        classified.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(threshold_column)
        .agg(
            *[
                expr(f"sum(IF({condition}, cases, 0))").alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def compute_ranking_metrics(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Measure how well ``score`` (0 to 1) predicts ``truth`` per group, ignoring rows where either is null.

    Returns ``cases``, ``positives``, ``positive_rate``, ``mean_score`` and ``auc``, the area under the
    ROC curve, which is null unless both classes are present.
    """
    lower_scores_window = (
        Window.partitionBy(*group_by)
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    score_buckets = (
        df.filter("score IS NOT NULL AND truth IS NOT NULL")
        .groupBy(*group_by, F.round("score", SCORE_DECIMALS).alias("level"))
        .agg(
            count("*").alias("cases"),
            count_if("truth").alias("positives"),
            F.sum("score").alias("scores"),
        )
        .withColumn("negatives", col("cases") - col("positives"))
        .withColumn(
            "outranked", zeroifnull(F.sum("negatives").over(lower_scores_window))
        )
    )
    return score_buckets.groupBy(*group_by).agg(
        F.sum("cases").alias("cases"),
        F.sum("positives").alias("positives"),
        expr("sum(positives) / sum(cases) AS positive_rate"),
        expr("sum(scores) / sum(cases) AS mean_score"),
        try_divide(
            expr("sum(positives * (outranked + negatives / 2))"),
            expr("double(sum(positives)) * sum(negatives)"),
        ).alias("auc"),
    )
