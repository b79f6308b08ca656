"""The three anomaly detectors. Each adds verdict columns to a feed's rows, without a shuffle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, lit, when

from vialtrace.functions.cold_chain import (
    breach_verdict_columns,
    excursion_runs,
    longest_run,
)
from vialtrace.functions.dosing import deviation_verdict_columns
from vialtrace.functions.enrollment import enrollment_verdict_columns
from vialtrace.settings import DEFAULT_BREACH_MINUTES, DEFAULT_WINDOW_DAYS

# Decimal places for reported metrics, rounded half to even.
COLD_CHAIN_DECIMALS = {"breach_duration_minutes": 1, "max_excursion_c": 2}
ENROLLMENT_DECIMALS = {"pace_per_day": 4, "projected_final": 2, "risk_score": 4}


def judge_shipments(
    shipments: DataFrame, breach_minutes: float = DEFAULT_BREACH_MINUTES
) -> DataFrame:
    """Classify each ``temperature_log`` by its longest excursion outside ``min_c`` to ``max_c``.

    Adds ``is_breach``, ``breach_duration_minutes``, ``max_excursion_c``, ``severity``, ``breach_start``
    and ``breach_end``, all null if the range is unknown. Severity is computed before rounding. The
    excursion is kept as ``longest_run`` so that other thresholds can be evaluated without the log.
    """
    min_c = col("min_c")
    longest_excursion = longest_run(
        excursion_runs(col("temperature_log"), min_c, col("max_c"))
    )
    verdict_columns = breach_verdict_columns(col("longest_run"), breach_minutes)
    verdict_columns.update(
        {
            name: bround(verdict_columns[name], scale)
            for name, scale in COLD_CHAIN_DECIMALS.items()
        }
    )
    has_range = min_c.isNotNull()
    return shipments.withColumn("longest_run", longest_excursion).withColumns(
        {name: when(has_range, value) for name, value in verdict_columns.items()}
    )


def judge_doses(doses: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Add ``is_deviation``, ``delta_days``, ``severity`` and ``source`` (the signal that flagged the dose)."""
    return doses.withColumns(
        deviation_verdict_columns(
            col("scheduled_date"),
            col("actual_date"),
            col("protocol_deviation_flag"),
            window_days,
        )
    )


def judge_sites(reports: DataFrame, as_of: date | Column | None = None) -> DataFrame:
    """Project each site report's enrollment from ``as_of`` (default: today) to the site's deadline.

    Adds ``status``, ``pace_per_day``, ``projected_final``, ``days_remaining`` and ``risk_score``, plus
    a ``_rounded`` copy of each fractional metric for display.
    """
    verdict_columns = enrollment_verdict_columns(
        target=col("enrollment_target"),
        enrolled=col("enrollment_actual"),
        start=col("enrollment_start_date"),
        deadline=col("enrollment_deadline"),
        as_of=lit(date.today() if as_of is None else as_of),
    )
    rounded_columns = {
        f"{name}_rounded": bround(name, scale)
        for name, scale in ENROLLMENT_DECIMALS.items()
    }
    return reports.withColumns(verdict_columns).withColumns(rounded_columns)
