"""Site history built from all published reports. A site has at most one report per batch."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, lead, lit, struct

from vialtrace.operators.detectors import judge_sites
from vialtrace.warehouse.layout import Warehouse

# Columns that define a site's enrollment plan. A change in any of them is an amendment.
ENROLLMENT_PLAN_COLUMNS = [
    "trial_id",
    "enrollment_target",
    "enrollment_start_date",
    "enrollment_deadline",
]


def month_ends(year: int) -> list[date]:
    """Return the last day of each month in ``year``."""
    return [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]


def site_history(reports_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of site enrollment plans. ``valid_to`` is exclusive, and null for current rows."""
    site_window = Window.partitionBy("site_id").orderBy("batch_date")
    enrollment_plan = struct(*ENROLLMENT_PLAN_COLUMNS)
    versions_df = (
        reports_df.withColumn(
            "amended",
            ~enrollment_plan.eqNullSafe(lag(enrollment_plan).over(site_window)),
        )
        .withColumn("version_no", count_if("amended").over(site_window).cast("int"))
        .groupBy("site_id", "version_no", *ENROLLMENT_PLAN_COLUMNS)
        .agg(F.min("batch_date").alias("valid_from"), count("*").alias("reports"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("site_id").orderBy("version_no")
    )
    return versions_df.withColumn("valid_to", valid_to).select(
        "site_id",
        "version_no",
        "valid_from",
        "valid_to",
        *ENROLLMENT_PLAN_COLUMNS,
        "reports",
    )


def build_risk_snapshots(
    reports_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute each site's enrollment risk on each snapshot date, using its latest report as of that date."""
    superseded_on = lead("batch_date").over(
        Window.partitionBy("site_id").orderBy("batch_date")
    )
    effective_reports_df = (
        reports_df.withColumn("superseded_on", superseded_on)
        .withColumn("as_of", explode(lit(list(snapshot_dates))))
        .filter(
            "as_of >= batch_date AND (as_of < superseded_on OR superseded_on IS NULL)"
        )
    )
    return judge_sites(effective_reports_df, col("as_of")).select(
        "site_id",
        "as_of",
        col("batch_date").alias("report_date"),
        "status",
        "projected_final",
        "risk_score",
        lag("status")
        .over(Window.partitionBy("site_id").orderBy("as_of"))
        .alias("previous_status"),
    )


def backfill_risk(
    warehouse: Warehouse,
    reports_df: DataFrame,
    snapshot_dates: Sequence[date],
    only: Sequence[date] | None = None,
) -> DataFrame:
    """Write one snapshot per date in ``snapshot_dates``, and return all stored snapshots.

    If ``only`` is given, just those date partitions are overwritten and the others are left unchanged.
    """
    target_dates = list(snapshot_dates if only is None else only)
    table = warehouse.gold("enrollment_risk_snapshots", partition_by="as_of")
    table.replace(
        target_dates,
        build_risk_snapshots(reports_df, snapshot_dates).filter(
            col("as_of").isin(target_dates)
        ),
    )
    return table.read()
