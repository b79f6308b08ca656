"""Streaming jobs produce the same tables regardless of micro-batch boundaries, arrival order or restarts."""

from __future__ import annotations

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_date, unix_micros

from tests.comparing import assert_matches_reference_sql
from tests.records import (
    FEB,
    JAN,
    MAR,
    at,
    dose,
    make_df,
    make_temperature_log,
    make_reading_message,
    notice,
    shipment,
    site,
    values,
)
from tests.studies import MINUTES_PER_DAY, generate_edge_case_tables, write_study
from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, SITES
from vialtrace.plans.curation.transform import update_silver
from vialtrace.plans.loading.replay import replay_quarantine
from vialtrace.runtime import checkpoint, configured
from vialtrace.settings import Settings
from vialtrace.sources.landing import LandingZone
from vialtrace.streaming.breach_exposure import BreachExposure
from vialtrace.streaming.cold_chain_alerts import ColdChainAlerts
from vialtrace.streaming.dosing_deviations import DosingDeviations
from vialtrace.streaming.file_ingest import FileIngest
from vialtrace.streaming.job import StreamJob, read_parquet_stream
from vialtrace.streaming.playback import StreamSimulator
from vialtrace.streaming.site_status import SiteStatus
from vialtrace.streaming.temperature_windows import TemperatureWindows
from vialtrace.streaming.tracker_sessions import TrackerSessions
from vialtrace.streaming.transit_board import TransitBoard
from vialtrace.study import Study
from vialtrace.trackers import NOTICE_SCHEMA, TRACKER_SCHEMA
from vialtrace.warehouse.table import Table


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamSourceDir:
    """A Parquet streaming source directory that tests append records to."""

    def __init__(self, spark, directory, schema):
        directory.mkdir()
        self._spark = spark
        self._folder = str(directory)
        self._schema = schema
        self.stream = read_parquet_stream(spark, self._folder, schema)

    def deliver(self, *records):
        make_df(self._spark, self._schema, list(records)).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)


@pytest.fixture
def messages(spark, tmp_path):
    return StreamSourceDir(spark, tmp_path / "messages", TRACKER_SCHEMA)


def run_with_crash_and_restart(job: StreamJob) -> None:
    """Crash the job after it writes its tables but before Spark commits the micro-batch, then restart it."""
    original_apply = job.apply

    def apply_then_crash(batch_df, epoch_id):
        original_apply(batch_df, epoch_id)
        raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(job, "apply", apply_then_crash)
        job.catch_up()
    job.catch_up()


@pytest.fixture
def alerts(spark, warehouse, messages):
    shipments_df = SHIPMENTS.enrich(make_df(spark, SHIPMENTS.schema, [shipment()]))
    return ColdChainAlerts(warehouse, messages.stream, lambda: shipments_df)


def test_late_reading_splits_alerted_run(alerts, messages):
    messages.deliver(
        *[make_reading_message(minute, minute, 9.0) for minute in (0, 20, 40, 50, 70)]
    )
    alerts.catch_up()
    assert values(alerts.result(), "run_start", "alert_at", "run_end") == [
        (at(0), at(40), at(70))
    ]
    messages.deliver(make_reading_message(99, 10, 5.0, delay=MINUTES_PER_DAY))
    run_with_crash_and_restart(alerts)
    assert values(alerts.result(), "run_start", "alert_at", "run_end") == [
        (at(20), at(50), at(70))
    ]


def test_multi_day_run_stays_intact_with_one_day_of_state(spark, alerts, messages):
    hourly_readings = [
        make_reading_message(hour, hour * 60, 20.0 if hour == 3 else 9.0)
        for hour in range(200)
    ]
    for batch in (hourly_readings[:100], hourly_readings[100:]):
        messages.deliver(*batch)
        alerts.catch_up()
    actual = values(
        alerts.result(),
        "run_start",
        "alert_at",
        "run_end",
        "readings",
        "max_excursion_c",
    )
    assert actual == [(at(0), at(60), at(199 * 60), 200, 12.0)]
    last_day_rows, compacted_rows = 24, 3
    assert (
        Table(spark, alerts.state_path("held_readings")).read().count()
        == last_day_rows + compacted_rows
    )


@pytest.mark.parametrize("commit", [2, 3, 4])
def test_rejected_messages_are_recorded_once_despite_crash_between_commits(
    alerts, messages, crash, commit
):
    messages.deliver(
        *[make_reading_message(1, 0, 9.0)] * 3,
        make_reading_message(2, 30, 9.0),
        make_reading_message(3, 40, 5.0),
        make_reading_message(4, 3 * MINUTES_PER_DAY, -999.0),
        make_reading_message(5, 1, 9.0, shipment_id=None),
        make_reading_message(6, 2, 9.0, shipment_id="SHP-unknown"),
        make_reading_message(7, 3, 9.0, measured_at=None),
        make_reading_message(8, 4, 5.0, delay=-1),
        *[make_reading_message(9, 5, 5.0, delay=MINUTES_PER_DAY + 1)] * 2,
        make_reading_message(10, 6, None),
    )
    with crash(before_commit=commit):
        alerts.catch_up()
    alerts.catch_up()
    assert values(alerts.result(), "readings") == [2]
    assert values(alerts.set_aside(), "reason", "messages") == [
        ("clock_ahead", 1),
        ("duplicate", 1),
        ("duplicate", 2),
        ("implausible_temp", 1),
        ("missing_measured_at", 1),
        ("missing_shipment_id", 1),
        ("missing_temp_c", 1),
        ("too_late", 1),
        ("unknown_shipment", 1),
    ]


def test_alerts_on_shipment_published_after_its_messages(
    spark, warehouse, messages, crash
):
    published_shipments = [shipment(shipment_id="other", required_temp_range=None)]
    job = ColdChainAlerts(
        warehouse,
        messages.stream,
        lambda: SHIPMENTS.enrich(make_df(spark, SHIPMENTS.schema, published_shipments)),
    )
    later_message = make_reading_message(
        4, 40 * MINUTES_PER_DAY, 5.0, shipment_id="other"
    )
    for batch in (
        [
            make_reading_message(1, 0, 9.0),
            make_reading_message(2, 30, 9.0),
            make_reading_message(3, 60, 5.0),
            later_message,
        ],
        [later_message],
    ):
        messages.deliver(*batch)
        job.catch_up()
    assert job.result().isEmpty()
    assert values(job.set_aside(), "reason") == [
        "duplicate",
        "no_range",
        *["unknown_shipment"] * 3,
    ]

    published_shipments.append(shipment())
    with crash(before_commit=2):
        job.catch_up()
    job.catch_up()
    assert values(job.result(), "shipment_id", "alert_at") == [("SHP-1", at(30))]
    assert values(job.set_aside(), "reading_id", "reason") == [
        (4, "duplicate"),
        (4, "no_range"),
    ]


def test_transit_board_buffers_readings_until_notice_and_applies_its_range(
    spark, warehouse, messages, tmp_path, crash
):
    notice_source = StreamSourceDir(spark, tmp_path / "notices", NOTICE_SCHEMA)
    job = TransitBoard(warehouse, notice_source.stream, messages.stream)
    columns = ("shipment_id", "readings", "last_temp_c", "alert_at", "state")
    messages.deliver(
        make_reading_message(1, 0, 9.0),
        make_reading_message(2, 20, 9.0),
        make_reading_message(9, 9 * MINUTES_PER_DAY, 5.0, shipment_id="unannounced"),
    )
    job.catch_up()
    assert job.result().isEmpty()

    notice_source.deliver(
        notice(5, 3 * MINUTES_PER_DAY, required_temp_range=[5.0, 15.0])
    )
    job.catch_up()
    assert values(job.result(), *columns) == [("SHP-1", 2, 9.0, None, "in_range")]

    notice_source.deliver(
        notice(4, 3 * MINUTES_PER_DAY),
        notice(6, 10 * MINUTES_PER_DAY, shipment_id="quiet"),
    )
    with crash(before_commit=2):
        job.catch_up()
    job.catch_up()
    no_readings_row = ("quiet", 0, None, None, "no_readings")
    assert values(job.result(), *columns) == [
        ("SHP-1", 2, 9.0, None, "out_of_range"),
        no_readings_row,
    ]
    assert values(
        Table(spark, job.state_path("held_events")).read(), "shipment_id"
    ) == ["quiet", "unannounced"]

    messages.deliver(
        make_reading_message(3, 9 * MINUTES_PER_DAY, 4.0),
        make_reading_message(4, 9 * MINUTES_PER_DAY + 1, 15.0),
    )
    run_with_crash_and_restart(job)
    assert values(job.result(), *columns) == [
        ("SHP-1", 4, 15.0, at(9 * MINUTES_PER_DAY), "breached"),
        no_readings_row,
    ]
    assert values(job.alerts(), "shipment_id", "alert_at") == [
        ("SHP-1", at(9 * MINUTES_PER_DAY))
    ]


def test_hourly_window_accepts_day_late_message_and_drops_duplicate(
    warehouse, messages
):
    job = TemperatureWindows(warehouse, messages.stream)
    latest_message = make_reading_message(2, MINUTES_PER_DAY + 59, 6.0, delay=0)
    messages.deliver(
        make_reading_message(1, 0, 4.0),
        latest_message,
        make_reading_message(3, 40 * MINUTES_PER_DAY, 5.0, delay=-39 * MINUTES_PER_DAY),
    )
    job.catch_up()
    messages.deliver(
        latest_message,
        make_reading_message(4, 59, 8.0, delay=MINUTES_PER_DAY),
        make_reading_message(5, 59, None, delay=MINUTES_PER_DAY),
    )
    run_with_crash_and_restart(job)
    windows = values(job.result(), "hour_start", "messages", "faulty", "mean_temp_c")
    assert windows == [(at(0), 3, 1, 6.0), (at(MINUTES_PER_DAY), 1, 0, 6.0)]


def test_hourly_windows_finalize_and_accept_very_old_timestamps(
    spark, warehouse, messages
):
    job = TemperatureWindows(warehouse, messages.stream)
    minutes = [-60 * 365 * MINUTES_PER_DAY, 0, 3 * MINUTES_PER_DAY, 6 * MINUTES_PER_DAY]
    for minute in minutes:
        messages.deliver(make_reading_message(minute, minute, 5.0))
        job.catch_up()
    assert values(job.result(), "hour_start") == [at(minute) for minute in minutes]
    assert values(warehouse.gold(job.name).read(["open"]), "hour_start") == [
        at(6 * MINUTES_PER_DAY)
    ]


@pytest.mark.parametrize("kind", [TemperatureWindows, TrackerSessions])
def test_state_is_bounded_to_last_day_while_processing_backlog(
    spark, warehouse, tmp_path, kind
):
    total_hours, hours_per_file = 400, 50
    backlog = make_df(
        spark,
        TRACKER_SCHEMA,
        [make_reading_message(hour, hour * 60, 5.0) for hour in range(total_hours)],
    ).toArrow()
    (inbox := tmp_path / "inbox").mkdir()
    for start in range(0, total_hours, hours_per_file):
        pq.write_table(
            backlog[start : start + hours_per_file], file := inbox / f"{start}.parquet"
        )
        os.utime(file, (start + 1, start + 1))
    job = kind(
        warehouse,
        read_parquet_stream(
            spark, str(inbox), TRACKER_SCHEMA, int(2.5 * file.stat().st_size)
        ),
    )
    job.catch_up()

    assert sum(values(job.result(), "messages")) == total_hours
    dedup_state = Table(spark, job.state_path("seen_messages"))
    assert [
        dedup_state.at_version(version + 1).read().count()
        for version in range(dedup_state.version)
    ] == [25] * 4


def test_day_late_message_merges_two_sessions(warehouse, messages):
    job = TrackerSessions(warehouse, messages.stream)
    messages.deliver(
        make_reading_message(1, 0, 5.0),
        make_reading_message(2, 120, None),
        make_reading_message(3, MINUTES_PER_DAY + 60, 5.0, delay=0),
    )
    job.catch_up()
    assert values(job.result(), "messages") == [1, 1, 1]
    messages.deliver(make_reading_message(4, 60, 5.0, delay=MINUTES_PER_DAY))
    run_with_crash_and_restart(job)
    sessions = values(job.result(), "session_start", "session_end", "messages")
    assert sessions == [
        (at(0), at(120), 3),
        (at(MINUTES_PER_DAY + 60), at(MINUTES_PER_DAY + 60), 1),
    ]


def test_correction_moves_dose_and_removes_empty_month(spark, warehouse, tmp_path):
    dose_source = StreamSourceDir(spark, tmp_path / "doses", DOSING_EVENTS.schema)
    job = DosingDeviations(warehouse, dose_source.stream, Settings())
    dose_source.deliver(dose(batch_date=JAN))
    job.catch_up()
    dose_source.deliver(dose(batch_date=FEB, actual_date=date(2025, 2, 3)))
    run_with_crash_and_restart(job)
    assert values(job.result(), "dose_month", "doses", "critical") == [
        (date(2025, 2, 1), 1, 1)
    ]


def test_site_status_ignores_stale_report(spark, warehouse, tmp_path):
    site_source = StreamSourceDir(spark, tmp_path / "sites", SITES.schema)
    job = SiteStatus(warehouse, site_source.stream)
    site_source.deliver(
        site(batch_date=JAN, enrollment_actual=0),
        site(batch_date=FEB, enrollment_actual=50),
    )
    job.catch_up()
    site_source.deliver(
        site(batch_date=JAN, enrollment_actual=100),
        site(batch_date=MAR, enrollment_actual=60),
    )
    run_with_crash_and_restart(job)
    actual = values(
        job.result(),
        "report_date",
        "status",
        "status_since",
        "previous_status",
        "status_changes",
    )
    assert actual == [(MAR, "ON_TRACK", FEB, "AT_RISK", 1)]


def test_exposure_updates_from_either_stream_and_recovers_from_crash_after_merge(
    spark, warehouse, tmp_path, crash
):
    shipment_source = StreamSourceDir(spark, tmp_path / "shipments", SHIPMENTS.schema)
    dose_source = StreamSourceDir(spark, tmp_path / "doses", DOSING_EVENTS.schema)
    job = BreachExposure(
        warehouse, shipment_source.stream, dose_source.stream, Settings()
    )
    breach_fields = {
        "temperature_log": make_temperature_log((0, 9.0), (60, 9.0)),
        "actual_arrival": at(25 * MINUTES_PER_DAY),
    }
    shipment_source.deliver(
        shipment(shipment_id="warm", **breach_fields),
        shipment(shipment_id="cleared", **breach_fields),
    )
    job.catch_up()
    assert values(job.result(), "shipment_id", "exposed_doses") == [
        ("cleared", 0),
        ("warm", 0),
    ]

    dose_source.deliver(
        *[
            dose(event_id=str(day), actual_date=date(2025, 2, day))
            for day in (1, 14, 15)
        ]
    )
    with crash(before_commit=2):
        job.catch_up()
    job.catch_up()
    assert values(job.result(), "exposed_doses") == [2, 2]

    shipment_source.deliver(shipment(shipment_id="cleared", batch_date=FEB))
    job.catch_up()
    assert values(job.result(), "shipment_id", "exposed_doses") == [("warm", 2)]


def test_dose_correction_reads_and_rewrites_only_affected_months(
    spark, warehouse, tmp_path, written_plans
):
    shipment_source = StreamSourceDir(spark, tmp_path / "shipments", SHIPMENTS.schema)
    dose_source = StreamSourceDir(spark, tmp_path / "doses", DOSING_EVENTS.schema)
    job = BreachExposure(
        warehouse, shipment_source.stream, dose_source.stream, Settings()
    )
    breach_log = make_temperature_log((0, 9.0), (60, 9.0))
    days = (12, 72, 132)
    shipment_source.deliver(
        *[
            shipment(
                shipment_id=str(d),
                temperature_log=breach_log,
                actual_arrival=at(d * MINUTES_PER_DAY),
            )
            for d in days
        ]
    )
    dose_source.deliver(
        *[
            dose(event_id=str(day), actual_date=at(day * MINUTES_PER_DAY).date())
            for day in days
        ]
    )
    job.catch_up()
    table_before = warehouse.gold(job.name)

    dose_source.deliver(
        dose(event_id="72", actual_date=date(2025, 3, 15), batch_date=FEB)
    )
    job.catch_up()
    assert values(job.result(), "shipment_id", "exposed_doses") == [
        ("12", 1),
        ("132", 1),
        ("72", 0),
    ]
    assert warehouse.gold(job.name).partitions_changed_since(table_before) == [
        "2025-03-01"
    ]
    assert (
        "GreaterThanOrEqual(actual_date,2025-03-01), LessThan(actual_date,2025-04-15)"
        in written_plans[-1]
    )


def test_many_files_create_one_branch_and_one_ledger_commit(spark, warehouse, tmp_path):
    batch_dir = tmp_path / "landing" / "feed=dosing_events" / f"batch_date={JAN}"
    batch_dir.mkdir(parents=True)
    for i in range(300):
        # Synthetic CSV lines.
        (batch_dir / f"{i:03d} +%.csv").write_text(
            f"EVT-1,PT-{i},t,2025-01-01,2025-01-01,True\n"
        )
    job = FileIngest(
        warehouse, LandingZone(spark, str(tmp_path / "landing")), DOSING_EVENTS
    )
    job.catch_up()
    assert values(job.result(), "file_name", "published_count") == [
        (f"{n:03d} +%.csv", 1) for n in range(300)
    ]
    assert (
        len(warehouse.bronze(DOSING_EVENTS).branches)
        == warehouse.ledger(DOSING_EVENTS).version
        == 1
    )
    assert (
        max(
            file.stat().st_size
            for file in tmp_path.glob("warehouse/bronze/*/manifest/*.json")
        )
        < 2_000
    )
    assert values(
        update_silver(warehouse, DOSING_EVENTS).read(), "patient_id", "versions"
    ) == [("PT-299", 300)]


def test_files_in_same_micro_batch_are_audited_separately_and_published_once(
    spark, warehouse, tmp_path, crash
):
    batch_dir = tmp_path / "landing" / "feed=dosing_events" / f"batch_date={JAN}"
    batch_dir.mkdir(parents=True)
    # Synthetic CSV lines; one is deliberately truncated.
    line = "EVT-1,p,t,2025-01-01,2025-01-01,True\n"
    for file_name, content in {
        "once.csv": line,
        "twice.csv": line * 2,
        "short.csv": "EVT-2,p\n",
    }.items():
        (batch_dir / file_name).write_text(content)
    job = FileIngest(
        warehouse, LandingZone(spark, str(tmp_path / "landing")), DOSING_EVENTS
    )
    with crash(before_commit=4):
        job.catch_up()
    run_with_crash_and_restart(job)
    assert values(
        job.result(),
        "file_name",
        "rejected_lines",
        "published_count",
        "quarantined_count",
    ) == [
        ("once.csv", 0, 1, 0),
        ("short.csv", 1, 0, 0),
        ("twice.csv", 0, 0, 2),
    ]
    table = warehouse.bronze(DOSING_EVENTS)
    assert (table.main().count(), table.quarantine().count()) == (1, 2)
    assert values(
        replay_quarantine(table, lambda df: df), "source_rows", "released"
    ) == [(2, True)]


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    return Study(
        spark,
        str(
            write_study(
                tmp_path_factory.mktemp("streams"), generate_edge_case_tables(seed=2)
            )
        ),
    )


def test_alerts_match_reference_across_many_micro_batches(spark, warehouse, study):
    simulator = StreamSimulator(spark, instalments=7)
    shipments_df = checkpoint(study.current(SHIPMENTS))
    stream_df = simulator.stream(
        "messages", study.tracker_readings(), unix_micros("received_at")
    )
    result_df = simulator.run(
        ColdChainAlerts(warehouse, stream_df, lambda: shipments_df)
    )
    assert_matches_reference_sql(result_df, "stream_cold_chain_alerts", study.data_dir)


def test_deviation_counts_match_reference_with_batches_in_reverse_order(
    spark, warehouse, study
):
    simulator = StreamSimulator(spark, instalments=4)
    stream_df = simulator.stream(
        "doses", study.delivered(DOSING_EVENTS), -unix_date("batch_date")
    )
    result_df = simulator.run(DosingDeviations(warehouse, stream_df, study.settings))
    assert_matches_reference_sql(result_df, "stream_dosing_deviations", study.data_dir)
