"""Queries that run the dosing reports on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialtrace.anomalies import COLD_CHAIN, DOSING_DEVIATION
from vialtrace.feeds import DOSING_EVENTS
from vialtrace.plans.dosing import adherence, supply
from vialtrace.study import Study


def site_flag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure under- and over-reporting of deviations by comparing each site's flags with its dosing dates."""
    return adherence.site_flag_accuracy(
        Study(spark, data_dir).verdicts(DOSING_DEVIATION)
    )


def patient_deviation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's adherence rate and longest deviation streak."""
    return adherence.patient_deviation_streaks(
        Study(spark, data_dir).verdicts(DOSING_DEVIATION)
    )


def site_deviation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with a deviation rate far above the rest of their trial, as candidates for monitoring visits."""
    return adherence.site_deviation_outliers(
        Study(spark, data_dir).verdicts(DOSING_DEVIATION)
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of dosed patients and patients with deviations by trial and month, with totals."""
    return adherence.estimate_distinct_patients(
        Study(spark, data_dir).verdicts(DOSING_DEVIATION)
    )


def doses_after_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doses that probably came from a shipment with a cold-chain breach."""
    study = Study(spark, data_dir)
    return supply.doses_after_breach(
        study.verdicts(COLD_CHAIN), study.current(DOSING_EVENTS)
    )
