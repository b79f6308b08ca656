"""Predict cold-chain breaches and dose deviations using only features available before the event.

Both models use a time-based split to mirror production: train before a cutoff and score from the cutoff onward.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, Feed
from vialtrace.functions.instants import hours_between, utc_date
from vialtrace.models import linear
from vialtrace.models.track_record import TargetEncodingModel
from vialtrace.runtime import materialize
from vialtrace.warehouse.layout import Warehouse

BREACH_RISK = TargetEncodingModel(
    name="breach_risk",
    parties=("carrier", "origin_site"),
    traits={
        "long_haul": "ln(greatest(planned_hours, 1) / 48)",
        "frozen_goods": "max_c < 0",
        "ambient_goods": "min_c > 10",
    },
)

DOSE_DEVIATION = TargetEncodingModel(
    name="dose_deviation",
    parties=("patient_id", "site_id", "trial_id"),
    traits={"on_weekend": "weekday(scheduled_date) >= 5"},
)


def _train_and_score(
    warehouse: Warehouse,
    model: TargetEncodingModel,
    feed: Feed,
    features_df: DataFrame,
    labels: DataFrame,
    is_before_cutoff: Column,
    output_col: str,
) -> DataFrame:
    records = materialize(
        features_df.join(labels, feed.id_column, "left").drop("data_defect")
    )
    train_df = records.filter(is_before_cutoff & isnotnull(feed.anomaly_label))
    model.train(warehouse, train_df, feed.anomaly_label)

    test_df = records.filter(~is_before_cutoff).drop(feed.anomaly_label)
    scores = warehouse.store(
        f"{model.name}_scores",
        model.score(warehouse, test_df, feed.id_column, output_col),
    )
    metrics = linear.compare_scores(
        scores.join(labels, feed.id_column),
        feed.anomaly_label,
        {"model": col(output_col)},
    )
    linear.report(warehouse, model.name, metrics)
    return scores


def predict_breaches(
    warehouse: Warehouse, shipments: DataFrame, labels: DataFrame, cutoff: date
) -> DataFrame:
    """Return the breach probability for each current shipment dispatched on or after ``cutoff`` (UTC)."""
    features_df = shipments.select(
        "shipment_id",
        *BREACH_RISK.parties,
        "ship_timestamp",
        hours_between("ship_timestamp", "expected_arrival").alias("planned_hours"),
        "min_c",
        "max_c",
    )
    is_before_cutoff = utc_date("ship_timestamp") < lit(cutoff)
    return _train_and_score(
        warehouse,
        BREACH_RISK,
        SHIPMENTS,
        features_df,
        labels,
        is_before_cutoff,
        "breach_probability",
    )


def predict_deviations(
    warehouse: Warehouse, doses: DataFrame, labels: DataFrame, cutoff: date
) -> DataFrame:
    """Return the deviation probability for each current dose scheduled on or after ``cutoff``."""
    features_df = doses.select("event_id", *DOSE_DEVIATION.parties, "scheduled_date")
    is_before_cutoff = col("scheduled_date") < lit(cutoff)
    return _train_and_score(
        warehouse,
        DOSE_DEVIATION,
        DOSING_EVENTS,
        features_df,
        labels,
        is_before_cutoff,
        "deviation_probability",
    )
