"""Queries that run the loading jobs on a directory of source tables, each in an empty scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from vialtrace.feeds import DOSING_EVENTS, FEEDS, SHIPMENTS, SITES, Feed
from vialtrace.operators.unions import union_all, union_tagged
from vialtrace.plans.loading import exports
from vialtrace.plans.loading.ingest import ingest, ingest_feed, publish_feed
from vialtrace.plans.loading.replay import replay_quarantine, respell_carriers
from vialtrace.runtime import new_scratch_path, run_concurrently
from vialtrace.sources.landing import LandingZone
from vialtrace.study import Study
from vialtrace.warehouse.audited import AuditedTable
from vialtrace.warehouse.branches import (
    BRANCH_COLUMN,
    collect_branch_names,
    with_batch_branch,
)
from vialtrace.warehouse.layout import Warehouse

SHIPMENT_FIELDS = (
    "shipment_id",
    "trial_id",
    "origin_site",
    "destination_site",
    "carrier",
    "ship_timestamp",
    "expected_arrival",
    "actual_arrival",
)
READING_COUNT = "array_size(temperature_log) AS reading_count"

# Scalar values extracted from a shipment's nested columns: the last reading and the temperature range bounds.
LOG_AND_RANGE_BOUNDS = (
    "try_element_at(temperature_log, -1).timestamp AS last_reading_at",
    "try_element_at(temperature_log, -1).temp_c AS last_temp_c",
    "get(required_temp_range, 0) AS range_first",
    "get(required_temp_range, 1) AS range_second",
)


def _run_ingest(spark: SparkSession, data_dir: str, feed: Feed) -> AuditedTable:
    landing = LandingZone(spark, Study(spark, data_dir).land_extracts(feed))
    return ingest_feed(landing, Warehouse.scratch(spark), feed)


def _run_publish(spark: SparkSession, data_dir: str, feed: Feed) -> AuditedTable:
    return publish_feed(
        Warehouse.scratch(spark), feed, Study(spark, data_dir).delivered(feed)
    )


def _read_main_and_quarantine(table: AuditedTable, *columns: str) -> DataFrame:
    """Return the union of main and quarantine. ``failure_reason`` is null for published rows."""
    return union_all([table.main(), table.quarantine()]).selectExpr(
        "batch_date", *columns, "failure_reason"
    )


def ingest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the site CSV files, and return all parsed rows with any quarantine reason."""
    return _read_main_and_quarantine(
        _run_ingest(spark, data_dir, SITES), *SITES.record_schema.names
    )


def ingest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the shipment CSV files and their JSON logs, and return all parsed rows with any quarantine reason."""
    table = _run_ingest(spark, data_dir, SHIPMENTS)
    return _read_main_and_quarantine(
        table, *SHIPMENT_FIELDS, READING_COUNT, *LOG_AND_RANGE_BOUNDS
    )


def ingest_dosing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dosing CSV files, and return all parsed rows with any quarantine reason."""
    return _read_main_and_quarantine(
        _run_ingest(spark, data_dir, DOSING_EVENTS), *DOSING_EVENTS.record_schema.names
    )


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled ingest over all CSV files, and report the outcome of each batch."""
    report_df = ingest(
        spark,
        Study(spark, data_dir).land_extracts(*FEEDS),
        Warehouse.scratch(spark).root,
    )
    return report_df.drop("unread_files")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files, and return the lines rejected for having the wrong number of fields."""
    warehouse = Warehouse.scratch(spark)
    ingest(spark, Study(spark, data_dir).land_extracts(*FEEDS), warehouse.root)
    rejected_df = union_tagged(
        "feed", {feed.name: warehouse.bronze(feed).rejected_lines() for feed in FEEDS}
    )
    return rejected_df.select(
        "feed", col(BRANCH_COLUMN).alias("branch_name"), "file_name", "rejected_line"
    )


def publish_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, audit and publish the site reports, and return all rows with any quarantine reason."""
    return _read_main_and_quarantine(
        _run_publish(spark, data_dir, SITES), *SITES.record_schema.names
    )


def publish_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, audit and publish the shipments, and return all rows with any quarantine reason."""
    output_cols = (
        "shipment_id",
        "trial_id",
        "destination_site",
        "carrier",
        "ship_timestamp",
        "actual_arrival",
    )
    return _read_main_and_quarantine(
        _run_publish(spark, data_dir, SHIPMENTS), *output_cols, READING_COUNT
    )


def publish_dosing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, audit and publish the dosing events, and return all rows with any quarantine reason."""
    return _read_main_and_quarantine(
        _run_publish(spark, data_dir, DOSING_EVENTS), *DOSING_EVENTS.record_schema.names
    )


def publish_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three feeds, and return the outcome that each table recorded for each branch."""
    tables = run_concurrently(
        spark, lambda feed: _run_publish(spark, data_dir, feed), FEEDS
    )
    return union_all(table.outcomes() for table in tables).drop(
        "state", "rejected_lines"
    )


def publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop the dosing load just before its last batch is published, then rerun it.

    Returns per-batch row counts for main at the interruption, and for main and quarantine after the rerun.
    """
    warehouse = Warehouse.scratch(spark)
    source_df = Study(spark, data_dir).delivered(DOSING_EVENTS)

    interrupted_table = warehouse.bronze(DOSING_EVENTS)
    branch_names = interrupted_table.stage(with_batch_branch(source_df))
    interrupted_table.audit(branch_names)
    interrupted_table.publish(branch_names[:-1])
    main_at_stop_df = warehouse.bronze(DOSING_EVENTS).main()

    restarted_table = publish_feed(warehouse, DOSING_EVENTS, source_df)
    snapshots = {
        "stop": main_at_stop_df,
        "main": restarted_table.main(),
        "quarantine": restarted_table.quarantine(),
    }
    return (
        union_tagged("seen_in", snapshots)
        .groupBy("batch_date")
        .agg(
            expr("count_if(seen_in = 'stop') AS main_at_stop"),
            expr("count_if(seen_in = 'main') AS published_count"),
            expr("count_if(seen_in = 'quarantine') AS quarantined_count"),
        )
        .withColumn(
            "fast_forwarded", expr("published_count > 0 AND quarantined_count = 0")
        )
    )


def staged_batch_isolation(
    spark: SparkSession, data_dir: str, held_batches: int = 2
) -> DataFrame:
    """Publish the site reports except for the latest batches, which are staged twice and left unpublished.

    Returns each batch's row count in main and, for pending batches, the row and distinct ID counts on the branch.
    """
    warehouse = Warehouse.scratch(spark)
    source_df = with_batch_branch(Study(spark, data_dir).delivered(SITES))
    held_branches = collect_branch_names(source_df)[::-1][:held_batches]
    is_held = col(BRANCH_COLUMN).isin(held_branches)

    writer = warehouse.bronze(SITES)
    writer.load(source_df.filter(~is_held))
    for _ in range(2):
        writer.stage(source_df.filter(is_held))

    reader = warehouse.bronze(SITES)
    tagged_dfs = [
        source_df.select("batch_date", is_held.alias("is_pending")),
        reader.main().selectExpr("batch_date", "1 AS in_main"),
        reader.staged(*held_branches).selectExpr(
            "batch_date", "1 AS on_branch", "site_id"
        ),
    ]
    is_pending = F.max("is_pending")
    return (
        union_all(tagged_dfs)
        .groupBy("batch_date")
        .agg(
            is_pending.alias("is_pending"),
            count("in_main").alias("main_rows"),
            when(is_pending, count("on_branch")).alias("branch_rows"),
            when(is_pending, count_distinct("site_id")).alias("branch_ids"),
        )
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize carrier names in quarantined shipments, deduplicate, and release rows that then pass the audit."""
    replayed_df = replay_quarantine(
        _run_publish(spark, data_dir, SHIPMENTS), respell_carriers
    )
    return replayed_df.select(
        "batch_date",
        "shipment_id",
        "carrier",
        "source_rows",
        "released",
        "failure_reason",
    )


def export_feeds_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all three feeds as CSV, and return the shipments read back from the exported files."""
    study = Study(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    exports.export_feeds(
        spark, {feed: study.delivered(feed) for feed in FEEDS}, export_dir
    )
    return exports.read_exported_feed(spark, SHIPMENTS, export_dir).selectExpr(
        "batch_date",
        *SHIPMENT_FIELDS,
        READING_COUNT,
        "array_size(filter(temperature_log.temp_c, temp_c -> temp_c IS NULL)) AS missing_temps",
        *LOG_AND_RANGE_BOUNDS,
    )


def export_label_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labels as JSON keyed by record ID, and return all flags read back from the exported files."""
    study = Study(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    exports.export_labels(
        spark, {feed: study.labels(feed) for feed in FEEDS}, export_dir
    )
    return exports.read_exported_labels(spark, export_dir)
