"""Forecast site enrollment several months ahead, improving on linear extrapolation.

Linear extrapolation ignores that sites stop at their target or deadline, and has too little data for
newly opened sites. This forecast starts from a projection that handles both cases, then fits a
residual correction by backtesting that projection against each site's later reports.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    exp,
    greatest,
    last,
    lead,
    least,
    lit,
    unix_date,
)

from vialtrace.functions.enrollment import daily_enrollment_rate
from vialtrace.models import linear
from vialtrace.runtime import checkpoint
from vialtrace.warehouse.layout import Warehouse

# Pseudo-count that smooths a site's rate toward its planned rate, as if this many patients had enrolled on plan.
PLAN_PRIOR_PATIENTS = 5
# Time constant, in days, for the exponential decay of the new-site feature.
INITIAL_PHASE_DAYS = 120

FEATURES = ["gain_at_own_pace", "gain_on_plan", "gain_while_new"]


def _percent_of_target(patients: Column) -> Column:
    return patients / col("enrollment_target") * 100


def _with_projection(reports: DataFrame, until: Column) -> DataFrame:
    """Add the uncorrected ``projection`` for ``until`` and the features, as percentages of the target."""
    target = col("enrollment_target")
    enrolled = col("enrolled").cast("double")
    start, deadline, report_date = (
        col(n) for n in ("enrollment_start_date", "enrollment_deadline", "batch_date")
    )
    days_open = greatest(datediff(report_date, start), lit(0))
    days_ahead = greatest(
        datediff(least(until, deadline), greatest(report_date, start)), lit(0)
    )
    planned_rate = target / datediff(deadline, start)
    smoothed_rate = (enrolled + PLAN_PRIOR_PATIENTS) / (
        days_open + PLAN_PRIOR_PATIENTS / planned_rate
    )

    def project_gain(rate: Column) -> Column:
        return least(rate * days_ahead, greatest(target - enrolled, lit(0)))

    return reports.withColumns(
        {
            "projection": enrolled + project_gain(smoothed_rate),
            "gain_at_own_pace": _percent_of_target(project_gain(smoothed_rate)),
            "gain_on_plan": _percent_of_target(project_gain(planned_rate)),
            "gain_while_new": _percent_of_target(project_gain(smoothed_rate))
            * exp(-days_open / INITIAL_PHASE_DAYS),
        }
    )


def forecast_enrollment(
    warehouse: Warehouse, reports: DataFrame, cutoff: date, until: date
) -> DataFrame:
    """Forecast each site's enrollment on ``until``, using only published reports up to ``cutoff``.

    Reports dated ``until``, if any, are used only to evaluate the linear baseline and the model forecast.
    """
    site_window = Window.partitionBy("site_id").orderBy(unix_date("batch_date"))
    horizon_window = site_window.rangeBetween(1, (until - cutoff).days)
    history = checkpoint(
        reports.filter(col("batch_date") <= lit(cutoff))
        .filter("enrollment_actual IS NOT NULL AND enrollment_target IS NOT NULL")
        .withColumns(
            {
                # Enrollment is cumulative, so a lower count is stale. Use the running maximum.
                "enrolled": F.max("enrollment_actual").over(site_window),
                "is_latest": lead("batch_date").over(site_window).isNull(),
                "later_date": last("batch_date").over(horizon_window),
                "later_actual": last("enrollment_actual").over(horizon_window),
            }
        )
    )
    residual = _percent_of_target(
        greatest("later_actual", "enrolled") - col("projection")
    )
    backtests = _with_projection(
        history.filter("later_date IS NOT NULL"), col("later_date")
    )
    model = linear.fit(backtests, FEATURES, residual, family="gaussian")

    correction = linear.prediction(model, FEATURES) / 100 * col("enrollment_target")
    actual = col("enrollment_actual")
    daily_rate = daily_enrollment_rate(
        actual, col("enrollment_start_date"), col("batch_date")
    )
    forecasts = _with_projection(history.filter("is_latest"), lit(until)).select(
        "site_id",
        col("batch_date").alias("report_date"),
        actual.alias("last_actual"),
        (actual + daily_rate * datediff(lit(until), "batch_date")).alias(
            "linear_forecast"
        ),
        greatest(actual, col("projection") + correction).alias("forecast"),
        "enrollment_target",
    )
    linear.report(
        warehouse,
        "enrollment_forecast",
        _mean_absolute_errors(forecasts, reports, until),
    )
    return forecasts.drop("enrollment_target")


def _mean_absolute_errors(
    forecasts: DataFrame, reports: DataFrame, until: date
) -> DataFrame:
    """Compute the mean absolute error of both forecasts, as a fraction of the enrollment target."""
    actuals = reports.filter(col("batch_date") == lit(until)).select(
        "site_id", "enrollment_actual"
    )
    return forecasts.join(actuals, "site_id").selectExpr(
        "count(enrollment_actual) AS sites",
        "avg(abs(linear_forecast - enrollment_actual) / enrollment_target) AS linear_error",
        "avg(abs(forecast - enrollment_actual) / enrollment_target) AS forecast_error",
    )
