"""Maintain an append-only outbox with one alert per detector, record and anomalous verdict."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from vialtrace.anomalies import DETECTORS, ENROLLMENT_RISK, Detector
from vialtrace.operators.detectors import judge_sites
from vialtrace.plans.curation.transform import union_verdicts
from vialtrace.runtime import checkpoint
from vialtrace.settings import Settings
from vialtrace.warehouse.branches import BRANCH_COLUMN, BranchState, extract_branch_name
from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.table import Table

OUTBOX = "alert_outbox"
ALERT_KEY = ["detector", "record_id", "verdict"]


def judge_on_arrival(
    detector: Detector, records: DataFrame, settings: Settings
) -> DataFrame:
    """Evaluate each record version as of ingestion. Site reports use their own ``batch_date`` as the as-of date."""
    if detector is ENROLLMENT_RISK:
        return judge_sites(records, col("batch_date"))
    return detector.judge(records, settings)


def append_alerts(
    outbox: Table, version_verdicts: Mapping[Detector, DataFrame]
) -> DataFrame:
    """Append alerts that are not yet in the outbox, dated by the first batch that triggered them.

    Args:
        version_verdicts: Each detector's verdicts for all published record versions. See :func:`judge_on_arrival`.

    Returns:
        The full outbox. ``still_active`` is true if the record's latest version has the alert's verdict.
    """
    latest_batch_date = F.max("batch_date").over(
        Window.partitionBy("detector", "record_id")
    )
    alerts = checkpoint(
        union_verdicts(version_verdicts)
        .withColumn("is_latest", col("batch_date") == latest_batch_date)
        .filter("is_anomaly")
        .groupBy(*ALERT_KEY)
        .agg(
            min_by("trial_id", "batch_date").alias("trial_id"),
            F.min("batch_date").alias("raised_on"),
            F.max("is_latest").alias("still_active"),
        )
    )
    new_alerts = (
        alerts.join(outbox.read(), ALERT_KEY, "left_anti") if outbox.exists else alerts
    )
    outbox.append(new_alerts.drop("still_active"))
    alert_status = alerts.select(*ALERT_KEY, "still_active")
    return (
        outbox.read()
        .join(alert_status, ALERT_KEY, "left")
        .fillna({"still_active": False})
    )


def append_warehouse_alerts(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Run :func:`append_alerts` on all published data in the warehouse."""
    version_verdicts = {
        detector: _load_version_verdicts(warehouse, detector, settings)
        for detector in DETECTORS
    }
    return append_alerts(warehouse.gold(OUTBOX), version_verdicts)


def _load_version_verdicts(
    warehouse: Warehouse, detector: Detector, settings: Settings
) -> DataFrame:
    """Return verdicts for all published versions. They are stored by branch, so only new or stale branches are evaluated."""
    bronze = warehouse.bronze(detector.feed)
    table = warehouse.gold(f"{detector.name}_versions", partition_by=BRANCH_COLUMN)
    setting = (
        None
        if detector is ENROLLMENT_RISK
        else str(getattr(settings, detector.setting))
    )
    published_branches = bronze.names_in(BranchState.PUBLISHED)
    cached_branches = set(published_branches).intersection(
        table.partitions if table.marks.get("setting") == setting else ()
    )
    records = detector.feed.enrich(
        bronze.passed(
            name for name in published_branches if name not in cached_branches
        )
    )
    verdicts = judge_on_arrival(detector, records, settings).drop("temperature_log")
    table.replace(
        set(table.partitions) - cached_branches,
        verdicts.withColumn(BRANCH_COLUMN, extract_branch_name(BRANCH_COLUMN)),
        setting=setting,
    )
    return table.read()
