"""Queries that run the enrollment reports on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialtrace.anomalies import COLD_CHAIN, DOSING_DEVIATION, ENROLLMENT_RISK
from vialtrace.feeds import SITES
from vialtrace.plans.enrollment import history, overview
from vialtrace.settings import REPORTING_DATE
from vialtrace.study import Study
from vialtrace.warehouse.layout import Warehouse


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of site enrollment plans, showing when targets and deadlines were amended."""
    history_df = history.site_history(Study(spark, data_dir).published(SITES))
    return Warehouse.scratch(spark).store("site_history", history_df)


def enrollment_risk_backfill(
    spark: SparkSession, data_dir: str, year: int = REPORTING_DATE.year
) -> DataFrame:
    """Backfill point-in-time snapshots of each site's enrollment risk for every month end in ``year``."""
    reports_df = Study(spark, data_dir).published(SITES)
    return history.backfill_risk(
        Warehouse.scratch(spark), reports_df, history.month_ends(year)
    )


def trial_enrollment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate site projections by country and trial to show whether strong sites offset underperforming ones."""
    return overview.trial_enrollment_rollup(
        Study(spark, data_dir).verdicts(ENROLLMENT_RISK)
    )


def site_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the results of all three detectors into one ranked row per site."""
    study = Study(spark, data_dir)
    return overview.site_risk_scorecard(
        study.verdicts(ENROLLMENT_RISK),
        study.verdicts(COLD_CHAIN),
        study.verdicts(DOSING_DEVIATION),
    )
