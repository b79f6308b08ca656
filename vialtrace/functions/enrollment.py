"""Enrollment risk detection: extrapolate a site's enrollment rate to its deadline and compare with its target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, greatest, least, lit, try_divide, when

# Statuses for sites that have missed their target or are projected to. The others are COMPLETE and ON_TRACK.
BEHIND_STATUSES = ("AT_RISK", "MISSED")


def is_behind(status: Column) -> Column:
    """Check whether the status is ``AT_RISK`` or ``MISSED``. Returns null for a null status."""
    return status.isin(*BEHIND_STATUSES)


def daily_enrollment_rate(enrolled: Column, start: Column, as_of: Column) -> Column:
    """Return the average patients enrolled per day since ``start``, or 0 if no days have elapsed."""
    days_elapsed = datediff(as_of, start)
    return when(days_elapsed > 0, enrolled / days_elapsed).when(days_elapsed <= 0, 0.0)


def enrollment_verdict_columns(
    target: Column, enrolled: Column, start: Column, deadline: Column, as_of: Column
) -> dict[str, Column]:
    """Build the unrounded verdict columns for a site report. All are null if a required field is missing.

    A site that has reached its target has stopped recruiting, so no further enrollment is projected.
    """
    is_complete = enrolled >= target
    is_recruiting = (enrolled < target) & start.isNotNull() & deadline.isNotNull()

    def select_by_state(
        when_complete: Column | str | float, when_recruiting: Column
    ) -> Column:
        return when(is_complete, when_complete).when(is_recruiting, when_recruiting)

    daily_rate = daily_enrollment_rate(enrolled, start, as_of)
    days_left = greatest(datediff(deadline, as_of), lit(0))
    projected = enrolled + daily_rate * days_left
    projected_status = (
        when(days_left == 0, "MISSED")
        .when(projected < target, "AT_RISK")
        .otherwise("ON_TRACK")
    )
    shortfall_ratio = try_divide(target - projected, target)
    return {
        "status": select_by_state("COMPLETE", projected_status),
        "pace_per_day": select_by_state(0.0, daily_rate),
        "projected_final": select_by_state(enrolled.cast("double"), projected),
        "days_remaining": select_by_state(0, days_left),
        "risk_score": select_by_state(
            0.0, least(greatest(shortfall_ratio, lit(0.0)), lit(1.0))
        ),
    }
