"""Run the data quality reports on a directory of input tables. None of them publishes any data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vialtrace.anomalies import COLD_CHAIN, DETECTORS
from vialtrace.feeds import DOSING_EVENTS, FEEDS, SHIPMENTS, SITES, Feed
from vialtrace.functions.instants import utc_date
from vialtrace.operators.unions import union_tagged
from vialtrace.plans.quality import batches, defects, detection, quarantine
from vialtrace.plans.quality.custom_suites import split_table
from vialtrace.study import Study
from vialtrace.trackers import TRACKER_SUITE
from vialtrace.warehouse.layout import Warehouse


def _run_per_feed(
    study: Study,
    report_fn: Callable[[Feed, DataFrame], DataFrame],
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Run a report on each feed's delivered rows and union the results, tagged by feed."""
    return union_tagged(
        "feed", {feed.name: report_fn(feed, study.delivered(feed)) for feed in feeds}
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each audit rule, per batch."""
    return _run_per_feed(
        Study(spark, data_dir), lambda feed, df: feed.audit(df).report()
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the audit and report each batch's outcome and how much of it would be published."""
    return _run_per_feed(
        Study(spark, data_dir), lambda feed, df: feed.audit(df).summary()
    )


def failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that fail each batch's audit, with failing row counts per rule, to report to the source."""
    return _run_per_feed(
        Study(spark, data_dir), lambda feed, df: feed.audit(df).failed_ids()
    )


def custom_suite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the tracker messages, a non-feed table, against their own suite and return the failed ids."""
    messages_df = Study(spark, data_dir).tracker_readings()
    return split_table(
        Warehouse.scratch(spark), "tracker_readings", messages_df, TRACKER_SUITE
    ).failed_ids


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unapproved carriers and out-of-range enrollment counts in the delivered data."""
    return _run_per_feed(
        Study(spark, data_dir), defects.unexpected_values, (SITES, SHIPMENTS)
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids duplicated within a batch, distinguishing exact duplicates from conflicting rows."""
    return _run_per_feed(Study(spark, data_dir), defects.duplicate_ids)


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physically impossible log entries that cause shipments to be quarantined."""
    return defects.implausible_readings(Study(spark, data_dir).delivered(SHIPMENTS))


def fahrenheit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered logs that were probably recorded in Fahrenheit."""
    return defects.fahrenheit_logs(Study(spark, data_dir).delivered(SHIPMENTS))


def stale_enrollment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published site reports whose enrollment count decreased, which understates the enrollment rate."""
    return defects.stale_enrollment_counts(Study(spark, data_dir).published(SITES))


def enrollment_dosing_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites whose enrollment report is inconsistent with their dosing records."""
    read_current = Study(spark, data_dir).current
    return defects.enrollment_dosing_mismatch(
        read_current(SITES), read_current(DOSING_EVENTS)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments and doses that reference an unknown site or a site in another trial."""
    read_current = Study(spark, data_dir).current
    return defects.orphan_references(
        read_current(SHIPMENTS), read_current(DOSING_EVENTS), read_current(SITES)
    )


def double_entered_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doses duplicated under a different event id, which the uniqueness rule can't detect."""
    return defects.double_entered_doses(Study(spark, data_dir).current(DOSING_EVENTS))


def quarantine_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the confirmed data defects that each feed's audit catches, and its false positives."""
    study = Study(spark, data_dir)
    return _run_per_feed(
        study,
        lambda feed, df: quarantine.quarantine_score(feed, df, study.labels(feed)),
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records with their state: resolved by a later batch, stale or missing."""
    return _run_per_feed(Study(spark, data_dir), quarantine.quarantine_backlog)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and maximum length per column and batch."""
    return _run_per_feed(
        Study(spark, data_dir), lambda _, df: batches.column_profile(df)
    )


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's new, changed and unchanged published records."""
    return _run_per_feed(Study(spark, data_dir), batches.batch_changes)


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each batch's dose timing distribution relative to earlier batches."""
    return batches.batch_drift(Study(spark, data_dir).published(DOSING_EVENTS))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from event to publication for shipments and doses, by event month."""
    study = Study(spark, data_dir)
    event_date_by_feed = {
        SHIPMENTS: utc_date("actual_arrival"),
        DOSING_EVENTS: col("actual_date"),
    }
    lags_by_feed = {
        feed.name: batches.publication_lag(
            study.published(feed), feed.id_column, event_date
        )
        for feed, event_date in event_date_by_feed.items()
    }
    return union_tagged("feed", lags_by_feed)


def detection_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each detector's recall on confirmed anomalies and its false positives."""
    study = Study(spark, data_dir)
    scores_by_detector = {
        detector.name: detection.detection_score(
            detector, study.verdicts(detector), study.labels(detector.feed)
        )
        for detector in DETECTORS
    }
    return union_tagged("detector", scores_by_detector)


def breach_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert counts and agreement with the labels across breach duration thresholds."""
    study = Study(spark, data_dir)
    return detection.breach_threshold_sweep(
        study.verdicts(COLD_CHAIN), study.labels(SHIPMENTS)
    )


def dosing_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deviation counts and agreement with the labels across dosing window sizes."""
    study = Study(spark, data_dir)
    return detection.dosing_window_sweep(
        study.current(DOSING_EVENTS), study.labels(DOSING_EVENTS)
    )
