"""Anomaly detection thresholds."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

DEFAULT_BREACH_MINUTES = 30
DEFAULT_WINDOW_DAYS = 3

# Default as-of date on which the built-in reports evaluate enrollment.
REPORTING_DATE = date(2025, 12, 31)


@dataclass(frozen=True)
class Settings:
    """Settings for a single transform run.

    Attributes:
        breach_minutes: Minimum duration of a temperature excursion that counts as a breach.
        window_days: Number of days a dose may be early or late without counting as a deviation.
        as_of: Date from which enrollment is projected. Defaults to today.
    """

    breach_minutes: float = DEFAULT_BREACH_MINUTES
    window_days: int = DEFAULT_WINDOW_DAYS
    as_of: date = field(default_factory=date.today)
