"""End-to-end tests of daily operational workflows through the CLI."""

from __future__ import annotations

import itertools
from pathlib import Path

import pytest

from tests.records import (
    FEB,
    JAN,
    dose,
    make_df,
    make_temperature_log,
    make_reading_message,
    notice,
    shipment,
    site,
    values,
)
from vialtrace.catalog import discover_queries
from vialtrace.cli import main
from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, SITES
from vialtrace.plans.loading.exports import export_feeds
from vialtrace.trackers import NOTICE_SCHEMA, TRACKER_SCHEMA


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command and reads its output as a DataFrame."""
    output_paths = (str(tmp_path / f"output-{index}") for index in itertools.count())

    def run(command_line: str):
        output_path = next(output_paths)
        main([*command_line.split(), "--output", output_path])
        return spark.read.parquet(output_path)

    return run


@pytest.fixture
def landing(spark, tmp_path) -> str:
    records_by_feed = {
        SITES: [site(enrollment_actual=100)],
        SHIPMENTS: [
            shipment(
                carrier="coldwyn",
                temperature_log=make_temperature_log((0, 9.0), (45, 9.0)),
            )
        ],
        DOSING_EVENTS: [
            dose(batch_date=JAN),
            dose(batch_date=FEB, protocol_deviation_flag=True),
        ],
    }
    landing_dir = str(tmp_path / "landing")
    export_feeds(
        spark,
        {
            feed: make_df(spark, feed.schema, rows)
            for feed, rows in records_by_feed.items()
        },
        landing_dir,
    )
    return landing_dir


def test_ingest_replay_withdraw_and_alert(spark, command, landing, warehouse, tmp_path):
    warehouse_arg = f"--warehouse {warehouse.root}"
    assert values(command(f"run --landing {landing} {warehouse_arg}"), "record_id") == [
        "EVT-1"
    ]
    assert values(
        command(f"ingest --landing {landing} {warehouse_arg}"), "quarantined_count"
    ) == [0, 0, 0, 1]
    assert (
        values(command(f"files {warehouse_arg}"), "line_count", "skipped_lines")
        == [(2, 1)] * 4
    )
    assert command(f"unread --landing {landing} {warehouse_arg} --feed sites").isEmpty()
    assert values(command(f"replay {warehouse_arg} --feed shipments"), "released") == [
        True
    ]
    assert values(
        command(f"withdraw {warehouse_arg} --feed dosing_events --batch {FEB}"),
        "outcome",
    ) == ["reverted"]
    verdicts_df = command(
        f"transform {warehouse_arg} --breach-minutes 20 --as-of 2025-06-30"
    )
    assert values(verdicts_df, "verdict") == ["COMPLETE", "critical", "none"]
    assert values(command(f"alert {warehouse_arg}"), "record_id", "verdict") == [
        ("SHP-1", "high")
    ]

    readings_df = make_df(
        spark,
        TRACKER_SCHEMA,
        [make_reading_message(1, 0, 9.0), make_reading_message(2, 30, 9.0)],
    )
    readings_df.write.parquet(str(tmp_path / "inbox" / "tracker_readings"))
    assert values(
        command(f"stream cold_chain_alerts {warehouse_arg} --inbox {tmp_path}/inbox"),
        "readings",
    ) == [2]


def test_stream_processes_backlog_one_file_per_micro_batch(
    spark, command, warehouse, tmp_path
):
    for minute in (0, 30, 200):
        readings_df = make_df(
            spark, TRACKER_SCHEMA, [make_reading_message(minute, minute, 5.0)]
        )
        readings_df.write.mode("append").parquet(str(tmp_path / "tracker_readings"))
    sessions_df = command(
        f"stream tracker_sessions --inbox {tmp_path} --warehouse {warehouse.root} --max-bytes 1"
    )
    assert values(sessions_df, "messages") == [1, 2]
    assert warehouse.gold("tracker_sessions").version == 3


def test_stream_transit_board(spark, command, warehouse, tmp_path):
    make_df(spark, NOTICE_SCHEMA, [notice(1, 0)]).write.parquet(
        str(tmp_path / "dispatch_notices")
    )
    make_df(spark, TRACKER_SCHEMA, [make_reading_message(1, 0, 9.0)]).write.parquet(
        str(tmp_path / "tracker_readings")
    )
    board_df = command(
        f"stream transit_board --inbox {tmp_path} --warehouse {warehouse.root}"
    )
    assert values(board_df, "state") == ["out_of_range"]


def test_watch(command, landing, warehouse):
    outcomes_df = command(
        f"watch --landing {landing} --warehouse {warehouse.root} --feed dosing_events"
    )
    assert values(outcomes_df, "fast_forwarded") == [True, True]


def test_missing_directory_raises_file_not_found(command, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        command(f"ingest --landing {tmp_path}/typo --warehouse {warehouse.root}")
    with pytest.raises(FileNotFoundError):
        command(f"transform --warehouse {tmp_path}/typo")


def test_query(command, data_root):
    assert (
        command(f"query detection_score --tables {data_root / 'sf0.001'}").count() == 3
    )


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"`{name}`" not in docs_text] == []
