"""The three anomaly detectors, defined through a common interface so jobs can handle them uniformly."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, SITES, Feed
from vialtrace.functions.enrollment import BEHIND_STATUSES
from vialtrace.operators.detectors import judge_doses, judge_shipments, judge_sites
from vialtrace.settings import Settings

# Severity levels for a breach or deviation, in ascending order.
SEVERITIES = ("medium", "high", "critical")


@dataclass(frozen=True, eq=False)
class Detector:
    """An anomaly detection rule that classifies each record of a feed.

    Attributes:
        name: Detector name, used in reports and as the gold table name.
        rule: Function that adds classification columns to silver rows, given the value of ``setting``.
        setting: Name of the :class:`Settings` field that parameterizes the rule.
        verdict_column: Column holding the classification; null if the record cannot be classified.
        anomalous: Values of ``verdict_column`` that count as anomalies.
        magnitude_column: Column holding the magnitude of the anomaly.
    """

    name: str
    feed: Feed
    rule: Callable[[DataFrame, Any], DataFrame]
    setting: str
    verdict_column: str
    anomalous: tuple[str, ...]
    magnitude_column: str

    def judge(self, silver_df: DataFrame, settings: Settings) -> DataFrame:
        """Apply the rule to silver rows, adding its classification columns."""
        return self.rule(silver_df, getattr(settings, self.setting))

    def is_anomaly(self) -> Column:
        """Return a boolean column that is true for anomalies and null for unclassified records."""
        return col(self.verdict_column).isin(*self.anomalous)


COLD_CHAIN = Detector(
    name="cold_chain",
    feed=SHIPMENTS,
    rule=judge_shipments,
    setting="breach_minutes",
    verdict_column="severity",
    anomalous=SEVERITIES,
    magnitude_column="breach_duration_minutes",
)
DOSING_DEVIATION = Detector(
    name="dosing_deviation",
    feed=DOSING_EVENTS,
    rule=judge_doses,
    setting="window_days",
    verdict_column="severity",
    anomalous=SEVERITIES,
    magnitude_column="delta_days",
)
ENROLLMENT_RISK = Detector(
    name="enrollment_risk",
    feed=SITES,
    rule=judge_sites,
    setting="as_of",
    verdict_column="status",
    anomalous=BEHIND_STATUSES,
    magnitude_column="risk_score",
)

DETECTORS = (COLD_CHAIN, DOSING_DEVIATION, ENROLLMENT_RISK)
