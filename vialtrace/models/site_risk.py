"""Predict which sites are truly under-enrolling, to prioritize the many alerts raised by the pace rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, greatest, least, lit

from vialtrace.functions.enrollment import is_behind
from vialtrace.models import linear
from vialtrace.warehouse.layout import Warehouse

# Approximate number of days a new site needs to ramp up.
RAMP_UP_DAYS = 30

FEATURES = {
    # Clipped log ratio of actual to expected enrollment, smoothed so that a new site is close to neutral.
    "attainment": "least(1, greatest(-2, ln((enrolled + 3) / (due + 3))))",
    # Near 0 while expected enrollment is low and noise dominates, near 1 once the count is reliable.
    "maturity": "due / (due + 10)",
    "mature_attainment": "attainment * maturity",
    "reached_target": "IF(completed_on IS NULL, 0D, 1D)",
}


def _progress(reports: DataFrame) -> DataFrame:
    """Compute each site's features over its recruiting period, relative to its original target and dates."""
    reports_with_counts = reports.filter(
        "enrollment_actual IS NOT NULL AND enrollment_target IS NOT NULL"
    )
    sites = reports_with_counts.groupBy("site_id").agg(
        expr("double(max(enrollment_actual)) AS enrolled"),
        expr("min_by(enrollment_target, batch_date) AS target"),
        expr("min_by(enrollment_start_date, batch_date) AS opened_on"),
        expr("min_by(enrollment_deadline, batch_date) AS deadline"),
        expr("max(least(batch_date, enrollment_deadline)) AS last_seen_on"),
        expr(
            "min(batch_date) FILTER (WHERE enrollment_actual >= enrollment_target) AS completed_on"
        ),
    )
    days_recruiting = (
        datediff(least("completed_on", "last_seen_on"), "opened_on") - RAMP_UP_DAYS
    )
    planned_rate = col("target") / datediff("deadline", "opened_on")
    return sites.withColumn(
        "due", planned_rate * greatest(days_recruiting, lit(0))
    ).selectExpr("site_id", *[f"{sql} AS {name}" for name, sql in FEATURES.items()])


def score_sites(
    warehouse: Warehouse, reports: DataFrame, rule_results: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the out-of-fold probability that each current site is at risk.

    Args:
        reports: All published site reports.
        rule_results: The current sites with the pace rule's ``status``, which is reported alongside the model score.
    """
    sites = (
        rule_results.selectExpr("site_id", "status AS rule_status")
        .join(_progress(reports), "site_id", "left")
        .fillna(0.0, list(FEATURES))
        .join(labels.select("site_id", "at_risk"), "site_id", "left")
    )
    scored = linear.predict_out_of_fold(
        sites, "site_id", list(FEATURES), col("at_risk"), "at_risk_probability"
    )
    scorers = {
        "model": col("at_risk_probability"),
        "pace_rule": is_behind(col("rule_status")),
    }
    linear.report(
        warehouse, "site_risk", linear.compare_scores(scored, "at_risk", scorers)
    )
    return scored.select("site_id", "rule_status", "at_risk_probability")
