"""Entry points that train and apply each model on a directory of delivered tables.

Fitted models and evaluation metrics are written to a scratch warehouse. The metrics are also logged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialtrace.anomalies import ENROLLMENT_RISK
from vialtrace.feeds import DOSING_EVENTS, FEEDS, SHIPMENTS, SITES
from vialtrace.models import data_defects, early_warning, site_risk, thermal_profiles
from vialtrace.models.enrollment_forecast import forecast_enrollment
from vialtrace.operators.detectors import judge_shipments
from vialtrace.settings import REPORTING_DATE
from vialtrace.study import Study
from vialtrace.warehouse.layout import Warehouse

LAST_QUARTER_START = date(2025, 10, 1)


def breach_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict the cold-chain breach probability at dispatch for each shipment sent on or after ``cutoff``."""
    study = Study(spark, data_dir)
    shipments = study.current(SHIPMENTS)
    labels = study.labels(SHIPMENTS)
    return early_warning.predict_breaches(
        Warehouse.scratch(spark), shipments, labels, cutoff
    )


def dose_deviation_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict the deviation probability of doses scheduled on or after ``cutoff``, so sites can send reminders."""
    study = Study(spark, data_dir)
    doses = study.current(DOSING_EVENTS)
    labels = study.labels(DOSING_EVENTS)
    return early_warning.predict_deviations(
        Warehouse.scratch(spark), doses, labels, cutoff
    )


def site_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's probability of under-enrolling, alongside its status under the pace rule."""
    study = Study(spark, data_dir)
    return site_risk.score_sites(
        Warehouse.scratch(spark),
        study.published(SITES),
        study.verdicts(ENROLLMENT_RISK),
        study.labels(SITES),
    )


def data_defect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered record's defect probability, alongside whether the audit quarantined it."""
    study = Study(spark, data_dir)
    return data_defects.score_records(
        Warehouse.scratch(spark),
        delivered={feed: study.delivered(feed) for feed in FEEDS},
        labels={feed: study.labels(feed) for feed in FEEDS},
    )


def enrollment_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 9, 30),
    until: date = REPORTING_DATE,
) -> DataFrame:
    """Forecast each site's enrollment a quarter ahead, using both linear extrapolation and a trained model."""
    reports = Study(spark, data_dir).published(SITES)
    return forecast_enrollment(Warehouse.scratch(spark), reports, cutoff, until)


def thermal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shipments by temperature profile to identify packaging and handling patterns."""
    shipments = Study(spark, data_dir).current(SHIPMENTS, thermal_profiles.with_profile)
    return thermal_profiles.cluster_profiles(Warehouse.scratch(spark), shipments)


def unusual_log_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shipments without a breach by how anomalous their temperature curve is within their peer group."""
    study = Study(spark, data_dir)
    shipments = study.current(
        SHIPMENTS, lambda df: thermal_profiles.with_shape_features(judge_shipments(df))
    )
    return thermal_profiles.rank_anomalous_logs(shipments)
