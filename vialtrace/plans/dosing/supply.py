"""Match doses to the breached shipments they may have come from.

Both shipments and doses can be heavily skewed toward one site, so they are never joined directly.
One side is first aggregated to one row per site and day, which bounds a site's rows by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from vialtrace.functions.instants import utc_date
from vialtrace.operators.joins import salted_join
from vialtrace.operators.unions import union_all
from vialtrace.runtime import checkpoint

SITE_DAY_KEY = ["trial_id", "site_id", "actual_date"]

# A shipment is assumed to be in use on its arrival date and for this many days afterward.
EXPOSURE_DAYS = 14


def doses_after_breach(
    shipment_verdicts_df: DataFrame, doses_df: DataFrame
) -> DataFrame:
    """Return doses for which the site's latest shipment on or before the dose date had a breach."""
    doses_df = checkpoint(
        doses_df.filter("site_id IS NOT NULL").select(
            "event_id", "patient_id", *SITE_DAY_KEY
        )
    )
    dosing_days_df = doses_df.select(*SITE_DAY_KEY).distinct()
    latest_daily_shipment_df = shipment_verdicts_df.groupBy(
        "trial_id",
        col("destination_site").alias("site_id"),
        utc_date("actual_arrival").alias("actual_date"),
    ).agg(
        F.max(struct("actual_arrival", "shipment_id", "is_breach", "severity")).alias(
            "delivery"
        )
    )
    as_of_window = Window.partitionBy("trial_id", "site_id").orderBy("actual_date")
    breached_days_df = (
        union_all([latest_daily_shipment_df, dosing_days_df])
        .withColumn("supply", F.max("delivery").over(as_of_window))
        .filter("delivery IS NULL AND supply.is_breach")
    )
    return salted_join(doses_df, breached_days_df, SITE_DAY_KEY).select(
        *doses_df.columns,
        "supply.shipment_id",
        "supply.severity",
        datediff("actual_date", utc_date("supply.actual_arrival")).alias(
            "days_since_arrival"
        ),
    )


def breach_exposure(shipment_verdicts_df: DataFrame, doses_df: DataFrame) -> DataFrame:
    """Count the doses given at each breached shipment's destination site during its exposure window."""
    shipment_cols = ["shipment_id", "trial_id", "destination_site", "severity"]
    daily_doses_df = (
        doses_df.filter("site_id IS NOT NULL")
        .groupBy(*SITE_DAY_KEY)
        .agg(count("*").alias("doses"))
    )
    exposure_days_df = (
        shipment_verdicts_df.filter("is_breach")
        .select(
            *shipment_cols,
            col("destination_site").alias("site_id"),
            utc_date("actual_arrival").alias("arrival_date"),
            explode(sequence(lit(0), lit(EXPOSURE_DAYS))).alias("days_on"),
        )
        .withColumn("actual_date", date_add("arrival_date", "days_on"))
    )
    return (
        salted_join(exposure_days_df, daily_doses_df, SITE_DAY_KEY, "left")
        .groupBy(*shipment_cols, "arrival_date")
        .agg(
            expr("coalesce(sum(doses), 0) AS exposed_doses"),
            expr("min(actual_date) FILTER (WHERE doses > 0) AS first_dose_date"),
            expr("max(actual_date) FILTER (WHERE doses > 0) AS last_dose_date"),
        )
    )
