"""Run the temperature reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialtrace.anomalies import COLD_CHAIN
from vialtrace.feeds import SHIPMENTS
from vialtrace.plans.temperature import logs, tracking
from vialtrace.runtime import materialize
from vialtrace.study import Study
from vialtrace.warehouse.layout import Warehouse


def reading_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current shipments' logs into a stored table of readings with their excursion magnitudes."""
    readings = logs.list_readings(Study(spark, data_dir).current_with_logs())
    return Warehouse.scratch(spark).store("reading_excursions", readings)


def cold_chain_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every excursion run of each current shipment, not only the longest."""
    return logs.list_runs(Study(spark, data_dir).current(SHIPMENTS, logs.with_runs))


def thermal_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's total time out of range and mean kinetic temperature, for release decisions."""
    shipments = Study(spark, data_dir).current(SHIPMENTS, logs.with_thermal_exposure)
    return shipments.filter("exposure IS NOT NULL").select("shipment_id", "exposure.*")


def log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each shipment's log: gaps, invalid entries and out-of-order readings."""
    shipments = Study(spark, data_dir).current(SHIPMENTS, logs.with_log_integrity)
    return shipments.select("shipment_id", "integrity.*")


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a logger was stuck on one value."""
    return logs.list_stuck_sensor_periods(
        Study(spark, data_dir).current(SHIPMENTS, logs.with_stuck_spells)
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of transit temperatures, by carrier and required range."""
    return logs.estimate_temperature_quantiles(
        Study(spark, data_dir).current_with_logs()
    )


def tracker_cold_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cold-chain breach rule to each shipment's tracker messages."""
    study = Study(spark, data_dir)
    return tracking.tracker_cold_chain(
        study.tracker_readings(), study.current(SHIPMENTS)
    )


def tracker_breach_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the breaches detected by trackers and by logs, with the tracker's lead time before arrival."""
    study = Study(spark, data_dir)
    log_verdicts = materialize(study.verdicts(COLD_CHAIN))
    return tracking.tracker_breach_coverage(
        tracking.tracker_cold_chain(study.tracker_readings(), log_verdicts),
        log_verdicts,
    )


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tracker's duplicates, faulty readings, late messages and clock skew."""
    return tracking.tracker_health(Study(spark, data_dir).tracker_readings())


def tracker_log_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tracker's readings with the shipment's own logger to detect miscalibrated sensors."""
    study = Study(spark, data_dir)
    return tracking.tracker_log_agreement(
        study.tracker_readings(), study.current_with_logs()
    )


def approx_chatty_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments whose trackers send a disproportionate share of the gateway's messages."""
    return tracking.find_heavy_hitter_trackers(
        Study(spark, data_dir).tracker_readings()
    )
