"""Replay a directory of source tables through each streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, unix_micros

from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, SITES, Feed
from vialtrace.operators.joins import salted_join
from vialtrace.runtime import materialize
from vialtrace.streaming.breach_exposure import BreachExposure
from vialtrace.streaming.cold_chain_alerts import ColdChainAlerts
from vialtrace.streaming.dosing_deviations import DosingDeviations
from vialtrace.streaming.file_ingest import FileIngest
from vialtrace.streaming.playback import StreamSimulator
from vialtrace.streaming.site_status import SiteStatus
from vialtrace.streaming.temperature_windows import TemperatureWindows
from vialtrace.streaming.tracker_sessions import TrackerSessions
from vialtrace.streaming.transit_board import TransitBoard
from vialtrace.study import Study
from vialtrace.warehouse.layout import Warehouse


def _messages(simulator: StreamSimulator, study: Study) -> DataFrame:
    return simulator.stream(
        "tracker_readings", study.tracker_readings(), unix_micros("received_at")
    )


def _batches(simulator: StreamSimulator, study: Study, feed: Feed) -> DataFrame:
    return simulator.stream(feed.name, study.delivered(feed), unix_date("batch_date"))


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish each dosing file independently as it arrives, and return the outcome per file."""
    lines = (
        Study(spark, data_dir).extract_lines().filter(col("feed") == DOSING_EVENTS.name)
    )
    # Files are never split across batches, so assign each file the earliest batch date among its lines.
    file_dates = materialize(
        lines.groupBy("file_name").agg(F.min("batch_date").alias("batch_date"))
    )
    simulator = StreamSimulator(spark)
    landing = simulator.landing(
        DOSING_EVENTS, salted_join(lines.drop("batch_date"), file_dates, ["file_name"])
    )
    return simulator.run(FileIngest(Warehouse.scratch(spark), landing, DOSING_EVENTS))


def _run_alert_stream(spark: SparkSession, data_dir: str) -> ColdChainAlerts:
    study = Study(spark, data_dir)
    simulator = StreamSimulator(spark)
    ranges = materialize(
        study.current(SHIPMENTS).select("shipment_id", "min_c", "max_c")
    )
    job = ColdChainAlerts(
        Warehouse.scratch(spark), _messages(simulator, study), lambda: ranges
    )
    simulator.run(job)
    return job


def stream_cold_chain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for excursions of 30 minutes or more, detected from live tracker messages."""
    return _run_alert_stream(spark, data_dir).result()


def stream_set_aside_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracker message deliveries that the alert stream did not use, with the reason."""
    return _run_alert_stream(spark, data_dir).set_aside()


def stream_transit_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments that have a dispatch notice, with a summary of their tracker readings so far."""
    study = Study(spark, data_dir)
    simulator = StreamSimulator(spark)
    notices = simulator.stream(
        "dispatch_notices", study.dispatch_notices(), unix_micros("received_at")
    )
    return simulator.run(
        TransitBoard(Warehouse.scratch(spark), notices, _messages(simulator, study))
    )


def stream_temperature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperature statistics per shipment, aggregated from tracker messages."""
    study = Study(spark, data_dir)
    simulator = StreamSimulator(spark)
    return simulator.run(
        TemperatureWindows(Warehouse.scratch(spark), _messages(simulator, study))
    )


def stream_tracker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each tracker's readings, starting a new session after a gap of more than an hour."""
    study = Study(spark, data_dir)
    simulator = StreamSimulator(spark)
    return simulator.run(
        TrackerSessions(Warehouse.scratch(spark), _messages(simulator, study))
    )


def stream_dosing_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deviation counts per trial, updated incrementally from batches and their corrections."""
    study = Study(spark, data_dir)
    simulator = StreamSimulator(spark)
    batches = _batches(simulator, study, DOSING_EVENTS)
    return simulator.run(
        DosingDeviations(Warehouse.scratch(spark), batches, study.settings)
    )


def stream_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's current enrollment status and the date it took effect."""
    study = Study(spark, data_dir)
    simulator = StreamSimulator(spark)
    return simulator.run(
        SiteStatus(Warehouse.scratch(spark), _batches(simulator, study, SITES))
    )


def stream_breach_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doses given within two weeks of each breached delivery, updated incrementally from both feeds."""
    study = Study(spark, data_dir)
    simulator = StreamSimulator(spark)
    shipments, doses = (
        _batches(simulator, study, feed) for feed in (SHIPMENTS, DOSING_EVENTS)
    )
    return simulator.run(
        BreachExposure(Warehouse.scratch(spark), shipments, doses, study.settings)
    )
