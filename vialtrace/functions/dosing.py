"""Dosing deviation detection: a dose is a deviation if it is outside the dosing window or flagged by the site."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, nullif, regexp_extract, when

from vialtrace.settings import DEFAULT_WINDOW_DAYS

# Severity levels above "medium", most severe first: (level, days off schedule as a multiple of window_days).
DEVIATION_SEVERITY_THRESHOLDS = (("critical", 3), ("high", 2))

PATIENT_ID_PATTERN = r"\APT-(SITE-[0-9]+)-[0-9]+\z"


def extract_site_id(patient_id: Column | str) -> Column:
    """Extract the site ID from a patient ID such as ``PT-SITE-00042-0003``. Returns null for other formats."""
    return nullif(regexp_extract(patient_id, PATIENT_ID_PATTERN, 1), lit(""))


def deviation_severity(
    days_off: Column, flagged: Column, window_days: Column | int
) -> Column:
    """Classify the severity of a dose given ``days_off`` days early or late. A flag alone is ``medium``."""
    severity = when(days_off <= window_days, when(flagged, "medium").otherwise("none"))
    for level, window_factor in DEVIATION_SEVERITY_THRESHOLDS:
        severity = severity.when(days_off >= window_days * window_factor, level)
    return severity.when(days_off.isNotNull(), "medium")


def deviation_verdict_columns(
    scheduled_date: Column,
    actual_date: Column,
    deviation_flag: Column,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> dict[str, Column]:
    """Build the verdict columns for a dose. A null flag is treated as false; a null date makes all columns null."""
    if window_days < 0:
        raise ValueError(f"window_days must not be negative, not {window_days}")
    delta_days = datediff(actual_date, scheduled_date)
    days_off = F.abs(delta_days)
    flagged = deviation_flag.eqNullSafe(True)
    out_of_window = days_off > window_days
    in_window = days_off <= window_days
    return {
        "is_deviation": when(out_of_window, True).when(in_window, flagged),
        "delta_days": delta_days.cast("double"),
        "severity": deviation_severity(days_off, flagged, window_days),
        "source": when(out_of_window & flagged, "both")
        .when(out_of_window, "date_window")
        .when(in_window & flagged, "flag")
        .when(in_window, "none"),
    }
