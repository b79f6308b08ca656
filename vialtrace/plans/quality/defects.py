"""Identify defects in delivered data so that they can be fixed at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    exists,
    expr,
    isnan,
    isnotnull,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, Feed
from vialtrace.functions.readings import (
    has_implausible_reading,
    is_plausible,
    range_bounds,
)
from vialtrace.operators.audit import find_duplicate_keys
from vialtrace.operators.expectations import Between, InSet
from vialtrace.operators.joins import salted_join, broadcast_or_salted_join
from vialtrace.operators.unions import union_all, union_tagged
from vialtrace.runtime import checkpoint

# Sentinel value that a logger writes in place of a temperature when it detects a fault.
SENSOR_FAULT_C = -999.0


def unexpected_values(feed: Feed, delivered: DataFrame) -> DataFrame:
    """Return values that violate the feed's allowed-value and range rules, with counts and first and last batch."""
    violations_df = union_all(
        delivered.filter(rule.fails()).select(
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias("bad_value"),
            feed.id_column,
            "batch_date",
        )
        for rule in feed.suite.rules
        if isinstance(rule, (InSet, Between)) and rule.column not in feed.suite.derived
    )
    return violations_df.groupBy("column_name", "bad_value").agg(
        count("*").alias("row_count"),
        count_distinct(feed.id_column).alias("id_count"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )


def duplicate_ids(feed: Feed, delivered: DataFrame) -> DataFrame:
    """Return ids duplicated within a batch, flagging whether their rows conflict or are exact duplicates."""
    key_cols = ["batch_date", feed.id_column]
    df = delivered.filter(isnotnull(feed.id_column))
    if feed.is_wide:
        df = broadcast_or_salted_join(df, find_duplicate_keys(df, key_cols), key_cols)
    return (
        df.groupBy(*delivered.columns)
        .agg(count("*").alias("copies"))
        .groupBy("batch_date", col(feed.id_column).alias("record_id"))
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
        .withColumn("is_conflict", col("variants") > 1)
    )


def implausible_readings(shipments_df: DataFrame) -> DataFrame:
    """Return log entries that indicate a sensor fault, with their 1-based position in the stored log."""
    entries_df = shipments_df.filter(
        has_implausible_reading(col("temperature_log"))
    ).select(
        "batch_date",
        "shipment_id",
        "carrier",
        posexplode("temperature_log").alias("position", "entry"),
    )
    temp_c = col("entry.temp_c")
    fault_type = (
        when(isnan(temp_c), "not_a_number")
        .when(temp_c == SENSOR_FAULT_C, "sentinel")
        .when(temp_c < 0, "too_low")
        .otherwise("too_high")
    )
    return entries_df.filter(~is_plausible(temp_c)).select(
        "batch_date",
        "shipment_id",
        "carrier",
        (col("position") + 1).alias("log_position"),
        col("entry.timestamp").alias("reading_at"),
        fault_type.alias("kind"),
        when(~isnan(temp_c), temp_c).alias("temp_c"),
    )


def fahrenheit_logs(shipments_df: DataFrame) -> DataFrame:
    """Return delivered logs with no reading in range as Celsius, but most in range when read as Fahrenheit.

    A log flagged ``looks_plausible`` passes the audit's temperature check and then raises a false breach.
    """
    min_c, max_c = range_bounds(col("required_temp_range"))
    temperatures = array_compact("temperature_log.temp_c")
    has_in_range_reading = exists(
        "temperature_log", lambda entry: entry["temp_c"].between(min_c, max_c)
    )
    in_range_if_fahrenheit = F.filter(
        temperatures, lambda temp_f: ((temp_f - 32) * 5 / 9).between(min_c, max_c)
    )
    candidates_df = shipments_df.filter(~has_in_range_reading.eqNullSafe(True)).select(
        "batch_date",
        "shipment_id",
        "carrier",
        array_size(temperatures).alias("readings"),
        array_size(in_range_if_fahrenheit).alias("in_range_if_fahrenheit"),
        (~has_implausible_reading(col("temperature_log"))).alias("looks_plausible"),
    )
    return candidates_df.filter("(2 * in_range_if_fahrenheit > readings) IS TRUE")


def stale_enrollment_counts(site_reports_df: DataFrame) -> DataFrame:
    """Return published site reports whose cumulative enrollment count is lower than an earlier report's.

    ``repeats_batch`` is the batch date of the latest earlier report with the same count, which was probably resent.
    """
    history_window = (
        Window.partitionBy("site_id")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same_count_window = Window.partitionBy("site_id", "enrollment_actual").orderBy(
        "batch_date"
    )
    return site_reports_df.select(
        "site_id",
        "batch_date",
        "enrollment_actual",
        F.max("enrollment_actual").over(history_window).alias("earlier_peak"),
        lag("batch_date").over(same_count_window).alias("repeats_batch"),
    ).filter("enrollment_actual < earlier_peak")


def enrollment_dosing_mismatch(sites_df: DataFrame, doses_df: DataFrame) -> DataFrame:
    """Return current sites that dosed more patients than they reported, or dosed any before enrollment opened."""
    site_key = ["site_id", "trial_id"]
    # Pre-aggregate to one row per site and day so that large sites don't skew the join.
    daily_new_patients_df = (
        doses_df.filter("site_id IS NOT NULL")
        .groupBy(*site_key, "patient_id")
        .agg(F.min("actual_date").alias("first_dosed"))
        .groupBy(*site_key, "first_dosed")
        .agg(count("*").alias("patients"))
    )
    return (
        daily_new_patients_df.join(sites_df, site_key)
        .groupBy(*site_key, col("batch_date").alias("report_date"), "enrollment_actual")
        .agg(
            expr("sum(IF(first_dosed <= batch_date, patients, 0)) AS dosed_patients"),
            expr(
                "sum(IF(first_dosed < enrollment_start_date, patients, 0)) AS dosed_before_opening"
            ),
        )
        .filter("dosed_patients > enrollment_actual OR dosed_before_opening > 0")
    )


def orphan_references(
    shipments_df: DataFrame, doses_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Return current shipments and doses that match no current site on both site id and trial id."""
    records_df = union_tagged(
        "feed",
        {
            SHIPMENTS.name: shipments_df.selectExpr(
                "shipment_id AS record_id", "trial_id", "destination_site AS site_id"
            ),
            DOSING_EVENTS.name: doses_df.selectExpr(
                "event_id AS record_id", "trial_id", "site_id"
            ),
        },
    )
    site_trials_df = sites_df.selectExpr("site_id", "trial_id AS site_trial_id")
    joined_df = salted_join(checkpoint(records_df), site_trials_df, ["site_id"], "left")
    return joined_df.filter("trial_id IS DISTINCT FROM site_trial_id").selectExpr(
        *records_df.columns,
        """CASE WHEN site_id IS NULL THEN 'no_site_id' WHEN site_trial_id IS NULL THEN 'unknown_site'
           ELSE 'trial_mismatch' END AS problem""",
        "site_trial_id",
    )


def double_entered_doses(doses_df: DataFrame) -> DataFrame:
    """Return current doses that duplicate another's trial, patient and scheduled date under a later event id.

    Doses whose patient id contains no site are excluded, since placeholder ids would be false duplicates.
    """
    natural_key = ["trial_id", "patient_id", "scheduled_date"]
    entries_df = checkpoint(
        doses_df.filter("site_id IS NOT NULL").select(
            *natural_key,
            struct("event_id", "actual_date", "protocol_deviation_flag").alias("entry"),
        )
    )
    duplicate_keys_df = (
        entries_df.groupBy(*natural_key)
        .agg(F.min("entry").alias("original"), count("*").alias("entries"))
        .filter("entries > 1")
    )
    return (
        salted_join(entries_df, duplicate_keys_df, natural_key)
        .filter("entry.event_id != original.event_id")
        .selectExpr(
            "entry.event_id",
            *natural_key,
            "original.event_id AS original_event_id",
            "entries",
            """entry.actual_date = original.actual_date
               AND entry.protocol_deviation_flag = original.protocol_deviation_flag AS agrees""",
        )
    )
