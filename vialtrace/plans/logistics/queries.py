"""Run the logistics reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialtrace.anomalies import COLD_CHAIN
from vialtrace.feeds import SHIPMENTS
from vialtrace.plans.logistics import incidents, performance
from vialtrace.study import Study


def carrier_depot_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers and depots on breach and delay metrics, with subtotals."""
    return performance.carrier_depot_scorecard(
        Study(spark, data_dir).verdicts(COLD_CHAIN)
    )


def weekly_breach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's weekly breach rate and four-week trailing rate."""
    return performance.weekly_breach_trend(Study(spark, data_dir).verdicts(COLD_CHAIN))


def worst_breaches_per_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's five worst breaches, ranked for review."""
    return performance.worst_breaches_per_trial(
        Study(spark, data_dir).verdicts(COLD_CHAIN)
    )


def breach_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group breaches into incidents when they overlap in time and share a carrier or depot."""
    return incidents.breach_incidents(Study(spark, data_dir).verdicts(COLD_CHAIN))


def transit_time_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's baseline transit time and outlier count."""
    return performance.transit_time_limits(Study(spark, data_dir).current(SHIPMENTS))


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose arrival delay into carrier, depot and destination site effects."""
    return performance.delay_attribution(Study(spark, data_dir).current(SHIPMENTS))
