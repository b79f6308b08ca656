"""Silver and gold tables across multiple runs: reruns, crash recovery, settings changes, rollbacks and alerts."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.counters import task_metrics
from tests.records import (
    APR,
    FEB,
    JAN,
    MAR,
    dose,
    make_df,
    make_temperature_log,
    shipment,
    site,
    values,
)
from vialtrace.anomalies import COLD_CHAIN, DOSING_DEVIATION, ENROLLMENT_RISK
from vialtrace.feeds import DOSING_EVENTS, FEEDS, SHIPMENTS, SITES
from vialtrace.plans.curation.alerts import append_warehouse_alerts
from vialtrace.plans.curation.merging import merge_verdicts, refresh_cold_chain
from vialtrace.plans.curation.rollback import roll_back_batch
from vialtrace.plans.curation.transform import (
    ingest_and_transform,
    transform,
    update_gold,
    update_silver,
)
from vialtrace.plans.enrollment.history import backfill_risk
from vialtrace.plans.enrollment.overview import site_risk_scorecard
from vialtrace.plans.loading.ingest import publish_feed
from vialtrace.plans.temperature.logs import list_readings
from vialtrace.settings import Settings
from vialtrace.study import Study
from vialtrace.warehouse.layout import Warehouse

FOUR_DAYS_LATE = date(2025, 1, 14)
TEN_DAYS_LATE = date(2025, 1, 20)
DOSES = [
    dose(event_id="corrected", batch_date=JAN, actual_date=TEN_DAYS_LATE),
    dose(event_id="corrected", batch_date=FEB, actual_date=FOUR_DAYS_LATE),
    dose(event_id="single", batch_date=FEB),
    dose(event_id="resent", batch_date=FEB),
    dose(event_id="resent", batch_date=MAR),
]
EXPECTED_VERDICTS = [
    ("corrected", "medium", 2),
    ("resent", "none", 2),
    ("single", "none", 1),
]


def load(
    warehouse: Warehouse, doses: list[dict], settings: Settings = Settings()
) -> list[tuple]:
    """Load doses through bronze, silver and gold, and return the stored verdicts."""
    publish_feed(
        warehouse, DOSING_EVENTS, make_df(warehouse.spark, DOSING_EVENTS.schema, doses)
    )
    update_silver(warehouse, DOSING_EVENTS)
    gold = update_gold(warehouse, DOSING_DEVIATION, settings)
    return values(gold.read(), "event_id", "severity", "versions")


@pytest.mark.parametrize(
    "commit", [2, 3, 4, 5, 6], ids=["stage", "audit", "publish", "silver", "gold"]
)
def test_rerun_recovers_from_crash_in_any_step(warehouse, crash, commit):
    with crash(before_commit=commit):
        load(warehouse, DOSES)
    assert load(warehouse, DOSES) == EXPECTED_VERDICTS


def test_end_to_end_run_scans_history_at_most_eight_times(spark, warehouse, tmp_path):
    ids = [str(i) for i in range(2_000)]
    doses = [
        dose(event_id=event_id, actual_date=TEN_DAYS_LATE)
        for event_id in [*ids, "copy", "copy", None]
    ]
    make_df(spark, DOSING_EVENTS.schema, doses).write.parquet(str(tmp_path / "history"))
    history = {DOSING_EVENTS: spark.read.parquet(str(tmp_path / "history"))}
    batch_dir = tmp_path / "landing" / "feed=dosing_events" / f"batch_date={FEB}"
    batch_dir.mkdir(parents=True)
    # Synthetic batch: a correction to the first dose, an empty line and a truncated line.
    (batch_dir / "doses.csv").write_text(
        "0,PT-SITE-1-1,TRIAL-1,2025-01-10,2025-01-10,False\n\n1,PT-SI\n"
    )

    with task_metrics(spark) as tasks:
        anomalies_df = ingest_and_transform(
            spark, str(tmp_path / "landing"), warehouse.root, history=history
        )
    assert values(anomalies_df, "record_id") == sorted(ids[1:])
    # Two scans each for staging, auditing and merging, then one each for gold and the anomalies.
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) // len(ids) <= 8


def test_gold_updates_only_on_new_batches_or_changed_settings(warehouse):
    assert load(warehouse, DOSES) == EXPECTED_VERDICTS
    initial_gold = warehouse.gold(DOSING_DEVIATION.name)
    load(warehouse, DOSES)
    assert warehouse.gold(DOSING_DEVIATION.name).version == initial_gold.version

    assert ("new", "none", 1) in load(warehouse, [dose(event_id="new", batch_date=APR)])
    assert warehouse.gold(DOSING_DEVIATION.name).partitions_changed_since(
        initial_gold
    ) == [str(APR)]
    assert [
        severity for _, severity, _ in load(warehouse, [], Settings(window_days=1))
    ] == ["critical", *["none"] * 3]


def test_tables_after_rollback_match_load_without_the_batch(spark, warehouse, tmp_path):
    baseline = Warehouse(spark, str(tmp_path / "unspoiled"))
    expected = load(
        baseline, [record for record in DOSES if record["batch_date"] != FEB]
    )
    load(warehouse, DOSES)

    for _ in range(2):
        outcomes = values(
            roll_back_batch(warehouse, DOSING_EVENTS, FEB), "event_id", "outcome"
        )
        assert outcomes == [
            ("corrected", "reverted"),
            ("resent", "unaffected"),
            ("single", "removed"),
        ]
    assert load(warehouse, DOSES) == expected
    assert_same_rows(
        warehouse.bronze(DOSING_EVENTS).main(), baseline.bronze(DOSING_EVENTS).main()
    )
    assert_same_rows(
        warehouse.silver(DOSING_EVENTS).read(), baseline.silver(DOSING_EVENTS).read()
    )
    assert warehouse.bronze(DOSING_EVENTS).staged("batch-2025-02-28").count() == 3


def test_alert_is_raised_once_and_retained_when_inactive(warehouse):
    def publish_and_get_alerts(doses):
        publish_feed(
            warehouse,
            DOSING_EVENTS,
            make_df(warehouse.spark, DOSING_EVENTS.schema, doses),
        )
        return values(
            append_warehouse_alerts(warehouse, Settings()),
            "verdict",
            "raised_on",
            "still_active",
        )

    assert publish_and_get_alerts(DOSES[:1]) == [("critical", JAN, True)]
    assert publish_and_get_alerts(DOSES) == [
        ("critical", JAN, False),
        ("medium", FEB, True),
    ]
    assert publish_and_get_alerts([DOSES[0] | {"batch_date": APR}]) == [
        ("critical", JAN, True),
        ("medium", FEB, False),
    ]
    verdicts = warehouse.gold(f"{DOSING_DEVIATION.name}_versions")
    assert verdicts.partitions_changed_since(
        verdicts.at_version(verdicts.version - 1)
    ) == [f"batch-{APR}"]
    roll_back_batch(warehouse, DOSING_EVENTS, APR)
    assert publish_and_get_alerts([]) == [
        ("critical", JAN, False),
        ("medium", FEB, True),
    ]


def test_incremental_refresh_matches_full_build_and_is_idempotent(spark, warehouse):
    breach_log = make_temperature_log((0, 9.0), (60, 9.0))
    existing = [
        shipment(shipment_id=name) for name in ("kept", "warmed", "resent", "garbled")
    ]
    updates = [
        shipment(shipment_id="warmed", batch_date=FEB, temperature_log=breach_log),
        shipment(shipment_id="resent", batch_date=FEB),
        shipment(
            shipment_id="garbled",
            batch_date=FEB,
            temperature_log=breach_log,
            carrier=None,
        ),
        shipment(shipment_id="added", batch_date=FEB, required_temp_range=None),
    ]
    incremental_table, full_table = (
        warehouse.merged_gold(name, SHIPMENTS) for name in ("stepwise", "whole")
    )
    merge_verdicts(
        incremental_table,
        COLD_CHAIN,
        make_df(spark, SHIPMENTS.schema, existing),
        Settings(),
    )
    merge_verdicts(
        full_table,
        COLD_CHAIN,
        make_df(spark, SHIPMENTS.schema, existing + updates),
        Settings(),
    )

    changes_df = refresh_cold_chain(
        incremental_table, make_df(spark, SHIPMENTS.schema, updates), Settings()
    )
    assert values(changes_df, "shipment_id", "outcome") == [
        ("added", "inserted"),
        ("resent", "same_grade"),
        ("warmed", "regraded"),
    ]
    assert refresh_cold_chain(
        incremental_table, make_df(spark, SHIPMENTS.schema, updates), Settings()
    ).isEmpty()
    assert_same_rows(incremental_table.read(), full_table.read())


def test_reports_from_warehouse_tables_match_reference_sql_on_raw_data(
    spark, warehouse, data_root
):
    study = Study(spark, str(data_root / "sf0.001"))
    for batch_filter in ("batch_date > '2025-06-30'", "batch_date <= '2025-06-30'"):
        for feed in FEEDS:
            publish_feed(warehouse, feed, study.delivered(feed).filter(batch_filter))
        transform(spark, warehouse.root, study.settings)
    detectors = (ENROLLMENT_RISK, COLD_CHAIN, DOSING_DEVIATION)
    scorecard_df = site_risk_scorecard(
        *[warehouse.gold(detector.name).read() for detector in detectors]
    )
    assert_matches_reference_sql(scorecard_df, "site_risk_scorecard", study.data_dir)
    assert_matches_reference_sql(
        list_readings(warehouse.silver(SHIPMENTS).read()),
        "reading_excursions",
        study.data_dir,
    )


def test_single_date_backfill_overwrites_only_its_snapshot(spark, warehouse):
    backfill_risk(
        warehouse,
        make_df(spark, SITES.schema, [site(enrollment_actual=0)]),
        [JAN, FEB, MAR],
    )
    fully_enrolled_df = make_df(spark, SITES.schema, [site(enrollment_actual=100)])
    snapshots_df = backfill_risk(
        warehouse, fully_enrolled_df, [JAN, FEB, MAR], only=[FEB]
    )
    assert values(snapshots_df, "as_of", "status") == [
        (JAN, "AT_RISK"),
        (FEB, "COMPLETE"),
        (MAR, "AT_RISK"),
    ]
