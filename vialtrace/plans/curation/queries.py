"""Queries that build silver and gold tables from a directory of source tables, each in an empty scratch warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vialtrace.anomalies import (
    COLD_CHAIN,
    DETECTORS,
    DOSING_DEVIATION,
    ENROLLMENT_RISK,
    Detector,
)
from vialtrace.feeds import DOSING_EVENTS, FEEDS, SHIPMENTS, SITES, Feed
from vialtrace.plans.curation import alerts
from vialtrace.plans.curation.merging import (
    merge_records,
    merge_verdicts,
    refresh_cold_chain,
)
from vialtrace.plans.curation.rollback import roll_back_batch
from vialtrace.plans.curation.transform import (
    ingest_and_transform,
    transform,
    update_silver,
)
from vialtrace.plans.loading.ingest import publish_feed
from vialtrace.runtime import run_concurrently
from vialtrace.settings import (
    DEFAULT_BREACH_MINUTES,
    DEFAULT_WINDOW_DAYS,
    REPORTING_DATE,
    Settings,
)
from vialtrace.study import Study
from vialtrace.warehouse.layout import Warehouse


def _build_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = Warehouse.scratch(spark).silver(feed)
    merge_records(table, feed, Study(spark, data_dir).delivered(feed))
    return table.read()


def _build_gold(
    spark: SparkSession, data_dir: str, detector: Detector, settings: Settings
) -> DataFrame:
    return Warehouse.scratch(spark).store(
        detector.name, Study(spark, data_dir, settings).verdicts(detector)
    )


def silver_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published report for each site, with its version count and first batch date."""
    return _build_silver(spark, data_dir, SITES).select(
        "site_id",
        "batch_date",
        *SITES.record_schema.names[1:],
        "versions",
        "first_batch_date",
    )


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published version of each shipment, with its delay and required temperature range."""
    return _build_silver(spark, data_dir, SHIPMENTS).select(
        "shipment_id",
        "batch_date",
        "trial_id",
        "origin_site",
        "destination_site",
        "carrier",
        "ship_timestamp",
        "actual_arrival",
        "delay_hours",
        "min_c",
        "max_c",
        "reading_count",
        "versions",
    )


def silver_dosing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published version of each dosing event, with the site ID parsed from its patient ID."""
    return _build_silver(spark, data_dir, DOSING_EVENTS).select(
        "event_id",
        "batch_date",
        "patient_id",
        "site_id",
        "trial_id",
        "scheduled_date",
        "actual_date",
        "protocol_deviation_flag",
        "versions",
    )


def gold_cold_chain(
    spark: SparkSession, data_dir: str, breach_minutes: float = DEFAULT_BREACH_MINUTES
) -> DataFrame:
    """Flag current shipments that stayed out of temperature range for ``breach_minutes``, with severity."""
    return _build_gold(
        spark, data_dir, COLD_CHAIN, Settings(breach_minutes=breach_minutes)
    ).select(
        "shipment_id",
        "trial_id",
        "is_breach",
        "breach_duration_minutes",
        "max_excursion_c",
        "severity",
        "breach_start",
        "breach_end",
    )


def gold_dosing_deviation(
    spark: SparkSession, data_dir: str, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Flag current doses that deviated from the protocol, with severity and detection source."""
    return _build_gold(
        spark, data_dir, DOSING_DEVIATION, Settings(window_days=window_days)
    ).select(
        "event_id",
        "patient_id",
        "trial_id",
        "is_deviation",
        "delta_days",
        "severity",
        "source",
    )


def gold_enrollment_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Project each current site's enrollment at its deadline from its pace, and score the shortfall."""
    return _build_gold(spark, data_dir, ENROLLMENT_RISK, Settings(as_of=as_of)).select(
        "site_id",
        "trial_id",
        "status",
        "pace_per_day",
        "projected_final",
        "days_remaining",
        "risk_score",
    )


def transform_all_feeds(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the feeds, run the scheduled transform, and return verdict counts per trial."""
    study = Study(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark, lambda feed: publish_feed(warehouse, feed, study.delivered(feed)), FEEDS
    )
    return transform(spark, warehouse.root, Settings(as_of=as_of))


def end_to_end_run(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 31)
) -> DataFrame:
    """Load the historical batches and the new CSV files, transform them, and return all anomalies."""
    study = Study(spark, data_dir)
    return ingest_and_transform(
        spark,
        study.land_extracts(*FEEDS),
        Warehouse.scratch(spark).root,
        Settings(as_of=as_of),
        history={feed: study.delivered(feed) for feed in FEEDS},
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cold-chain verdicts for all earlier batches, then upsert the latest batch and report its effect."""
    study = Study(spark, data_dir)
    shipments_df = study.delivered(SHIPMENTS)
    is_latest = col("batch_date") == lit(
        shipments_df.agg(F.max("batch_date")).first()[0]
    )
    table = Warehouse.scratch(spark).merged_gold(COLD_CHAIN.name, SHIPMENTS)
    merge_verdicts(table, COLD_CHAIN, shipments_df.filter(~is_latest), study.settings)
    return refresh_cold_chain(table, shipments_df.filter(is_latest), study.settings)


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per record and anomaly level ever detected, and whether it is still active."""
    study = Study(spark, data_dir)
    verdicts_by_detector = {
        detector: study.published(
            detector.feed,
            partial(alerts.judge_on_arrival, detector, settings=study.settings),
        )
        for detector in DETECTORS
    }
    return alerts.append_alerts(
        Warehouse.scratch(spark).gold(alerts.OUTBOX), verdicts_by_detector
    )


def batch_rollback(
    spark: SparkSession, data_dir: str, batch_date: date = date(2025, 11, 30)
) -> DataFrame:
    """Load the dosing events, roll back one batch, and return the resulting state of that batch's events."""
    warehouse = Warehouse.scratch(spark)
    publish_feed(
        warehouse, DOSING_EVENTS, Study(spark, data_dir).delivered(DOSING_EVENTS)
    )
    update_silver(warehouse, DOSING_EVENTS)
    return roll_back_batch(warehouse, DOSING_EVENTS, batch_date).selectExpr(
        "event_id",
        "outcome",
        "batch_date AS current_batch_date",
        "actual_date",
        "protocol_deviation_flag",
    )
