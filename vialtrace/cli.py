"""Command-line interface for running jobs manually or from a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialtrace.catalog import discover_queries
from vialtrace.feeds import DOSING_EVENTS, FEEDS, SHIPMENTS, SITES, Feed
from vialtrace.plans.curation.alerts import append_warehouse_alerts
from vialtrace.plans.curation.rollback import roll_back_batch
from vialtrace.plans.curation.transform import ingest_and_transform, transform
from vialtrace.plans.loading.ingest import ingest, list_loaded_files, unread_files
from vialtrace.plans.loading.replay import replay_quarantine, respell_carriers
from vialtrace.runtime import build_session, create_empty_df
from vialtrace.settings import DEFAULT_BREACH_MINUTES, DEFAULT_WINDOW_DAYS, Settings
from vialtrace.sources.landing import LandingZone
from vialtrace.streaming.breach_exposure import BreachExposure
from vialtrace.streaming.cold_chain_alerts import ColdChainAlerts
from vialtrace.streaming.dosing_deviations import DosingDeviations
from vialtrace.streaming.file_ingest import FileIngest
from vialtrace.streaming.job import StreamJob, read_parquet_stream
from vialtrace.streaming.site_status import SiteStatus
from vialtrace.streaming.temperature_windows import TemperatureWindows
from vialtrace.streaming.tracker_sessions import TrackerSessions
from vialtrace.streaming.transit_board import TransitBoard
from vialtrace.trackers import NOTICE_SCHEMA, TRACKER_SCHEMA
from vialtrace.warehouse.layout import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
STREAM_JOBS = (
    ColdChainAlerts,
    TransitBoard,
    TemperatureWindows,
    TrackerSessions,
    DosingDeviations,
    SiteStatus,
    BreachExposure,
)
DEFAULT_MICRO_BATCH_BYTES = 16 * 1024**3


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(options.breach_minutes, options.window_days, options.as_of)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage, audit and publish new batches from the landing directory."""
    return ingest(spark, options.landing, options.warehouse, options.late_files)


def _files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List ingested files with their row counts by outcome."""
    return list_loaded_files(Warehouse(spark, options.warehouse))


def _unread(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a feed's files that have landed but have not been loaded."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingZone(spark, options.landing)
    return unread_files(landing, warehouse, FEEDS_BY_NAME[options.feed])


def _transform(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the silver and gold tables."""
    return transform(spark, options.warehouse, _settings(options))


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest, transform, and store the list of all anomalies."""
    return ingest_and_transform(
        spark, options.landing, options.warehouse, _settings(options)
    )


def _alert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append new alerts to the outbox."""
    return append_warehouse_alerts(
        Warehouse(spark, options.warehouse), _settings(options)
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deduplicate a feed's quarantined rows, normalize carrier names, and release rows that pass validation."""
    feed = FEEDS_BY_NAME[options.feed]
    repair_fn = respell_carriers if feed is SHIPMENTS else lambda df: df
    return replay_quarantine(
        Warehouse(spark, options.warehouse).bronze(feed), repair_fn
    )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Roll back a published batch."""
    return roll_back_batch(
        Warehouse(spark, options.warehouse), FEEDS_BY_NAME[options.feed], options.batch
    )


def _run_stream_job(job: StreamJob, trigger_interval: str | None) -> DataFrame:
    job.catch_up()
    if trigger_interval:
        job.start(trigger_interval).awaitTermination()
    return job.result()


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a feed's files individually as they land."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingZone(spark, options.landing)
    return _run_stream_job(
        FileIngest(warehouse, landing, FEEDS_BY_NAME[options.feed]), options.every
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from Parquet files arriving in <inbox>/<source table name>."""
    warehouse = Warehouse(spark, options.warehouse)
    settings = _settings(options)

    def read_tracker_stream() -> DataFrame:
        return read_parquet_stream(
            spark,
            f"{options.inbox}/tracker_readings",
            TRACKER_SCHEMA,
            options.max_bytes,
        )

    def read_feed_stream(feed: Feed) -> DataFrame:
        return read_parquet_stream(spark, f"{options.inbox}/{feed.name}", feed.schema)

    def load_shipments() -> DataFrame:
        silver_table = warehouse.silver(SHIPMENTS)
        return (
            silver_table.read()
            if silver_table.exists
            else SHIPMENTS.enrich(create_empty_df(spark, SHIPMENTS.schema))
        )

    match options.job:
        case ColdChainAlerts.name:
            job = ColdChainAlerts(
                warehouse,
                read_tracker_stream(),
                load_shipments,
                settings.breach_minutes,
            )
        case TransitBoard.name:
            notices_df = read_parquet_stream(
                spark,
                f"{options.inbox}/dispatch_notices",
                NOTICE_SCHEMA,
                options.max_bytes,
            )
            job = TransitBoard(
                warehouse, notices_df, read_tracker_stream(), settings.breach_minutes
            )
        case TemperatureWindows.name:
            job = TemperatureWindows(warehouse, read_tracker_stream())
        case TrackerSessions.name:
            job = TrackerSessions(warehouse, read_tracker_stream())
        case DosingDeviations.name:
            job = DosingDeviations(warehouse, read_feed_stream(DOSING_EVENTS), settings)
        case SiteStatus.name:
            job = SiteStatus(warehouse, read_feed_stream(SITES))
        case _:
            job = BreachExposure(
                warehouse,
                read_feed_stream(SHIPMENTS),
                read_feed_stream(DOSING_EVENTS),
                settings,
            )
    return _run_stream_job(job, options.every)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of source Parquet tables."""
    return discover_queries()[options.name](spark, options.tables)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": [job.name for job in STREAM_JOBS]},
        "--tables": {"required": True, "help": "folder of delivered Parquet tables"},
        "--landing": {"required": True, "help": "folder of CSV deliveries"},
        "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
        "--warehouse": {"required": True, "help": "folder of the stored tables"},
        "--feed": {"required": True, "choices": FEEDS_BY_NAME},
        "--batch": {
            "required": True,
            "type": date.fromisoformat,
            "help": "the batch's date",
        },
        "--every": {"help": "keep running at this interval, such as '1 minute'"},
        "--max-bytes": {
            "type": int,
            "default": DEFAULT_MICRO_BATCH_BYTES,
            "help": "of messages per micro-batch",
        },
        "--late-files": {
            "action": "store_true",
            "help": "also load files that came after their batch was finished",
        },
        "--breach-minutes": {"type": int, "default": DEFAULT_BREACH_MINUTES},
        "--window-days": {"type": int, "default": DEFAULT_WINDOW_DAYS},
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "default: today",
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing its start"
        },
    }
    settings_args = ["--breach-minutes", "--window-days", "--as-of"]
    commands: dict[str, tuple[Command, list[str]]] = {
        "ingest": (_ingest, ["--landing", "--warehouse", "--late-files"]),
        "files": (_files, ["--warehouse"]),
        "unread": (_unread, ["--landing", "--warehouse", "--feed"]),
        "transform": (_transform, ["--warehouse", *settings_args]),
        "run": (_run, ["--landing", "--warehouse", *settings_args]),
        "alert": (_alert, ["--warehouse", *settings_args]),
        "replay": (_replay, ["--warehouse", "--feed"]),
        "withdraw": (_withdraw, ["--warehouse", "--feed", "--batch"]),
        "watch": (_watch, ["--landing", "--warehouse", "--feed", "--every"]),
        "stream": (
            _stream,
            ["job", "--inbox", "--warehouse", "--every", "--max-bytes", *settings_args],
        ),
        "query": (_query, ["name", "--tables"]),
    }
    parser = argparse.ArgumentParser(prog="vialtrace")
    subparsers = parser.add_subparsers(required=True)
    for name, (command, arg_names) in commands.items():
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for arg_name in (*arg_names, "--output"):
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vialtrace").setLevel(logging.INFO)
    result_df = options.command(build_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
