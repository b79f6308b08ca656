"""Tests for write-audit-publish: data visibility at each step, reruns and quarantine replay."""

from __future__ import annotations

import pytest

from tests.counters import task_metrics
from tests.records import FEB, JAN, MAR, dose, make_df, shipment, values
from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, SITES
from vialtrace.operators import joins
from vialtrace.plans.loading.ingest import publish_feed
from vialtrace.plans.loading.replay import replay_quarantine, respell_carriers
from vialtrace.warehouse.audited import AuditedTable, BranchStateError
from vialtrace.warehouse.branches import batch_branch_name, with_batch_branch

CLEAN = batch_branch_name(JAN)
MIXED = batch_branch_name(FEB)
SPOILED = batch_branch_name(MAR)
DOSES = [
    dose(event_id="a", batch_date=JAN),
    dose(event_id="b", batch_date=JAN),
    dose(event_id="a", batch_date=FEB),
    dose(event_id="c", batch_date=FEB, patient_id=None),
    dose(event_id=None, batch_date=MAR),
]
PUBLISHED = [("a", JAN), ("a", FEB), ("b", JAN)]
EXPECTED_QUARANTINE = [
    ("c", "expect_column_values_to_not_be_null(patient_id)", MIXED),
    (None, "event_id is null", SPOILED),
]


@pytest.fixture
def batches(spark):
    return with_batch_branch(make_df(spark, DOSING_EVENTS.schema, DOSES))


def stored(warehouse) -> tuple[list, list]:
    """Return the main and quarantine rows visible to a new reader."""
    table = warehouse.bronze(DOSING_EVENTS)
    quarantined_rows = values(
        table.quarantine(), "event_id", "failure_reason", "_quarantined_from_branch"
    )
    return values(table.main(), "event_id", "batch_date"), quarantined_rows


def test_rows_appear_in_quarantine_on_audit_and_in_main_on_publish(warehouse, batches):
    table = warehouse.bronze(DOSING_EVENTS)
    branch_names = table.stage(batches)
    assert stored(warehouse) == ([], [])
    assert values(table.staged(MIXED), "event_id") == ["a", "c"]
    with pytest.raises(BranchStateError):
        table.publish(branch_names)

    table.audit(branch_names)
    assert stored(warehouse) == ([], EXPECTED_QUARANTINE)
    table.publish(branch_names)
    assert stored(warehouse) == (PUBLISHED, EXPECTED_QUARANTINE)

    outcomes = values(
        table.outcomes(),
        "branch_name",
        "published_count",
        "quarantined_count",
        "fast_forwarded",
    )
    assert outcomes == [
        (CLEAN, 2, 0, True),
        (MIXED, 1, 1, False),
        (SPOILED, 0, 1, False),
    ]
    assert table.passed([CLEAN]).inputFiles() == table.staged(CLEAN).inputFiles()
    assert values(table.staged(MIXED), "event_id") == ["a", "c"]


def test_valid_batch_is_audited_and_counted_in_one_scan(spark, warehouse):
    doses = [dose(event_id=str(i)) for i in range(1_000)]
    table = warehouse.bronze(DOSING_EVENTS)
    branch_names = table.stage(
        with_batch_branch(make_df(spark, DOSING_EVENTS.schema, doses))
    )
    with task_metrics(spark) as tasks:
        table.audit(branch_names)
    assert table.branches[CLEAN].valid_rows == len(doses)
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks) // len(doses) == 1
    )


def test_null_and_duplicate_ids_are_counted_separately_from_batch_total(
    spark, warehouse
):
    doses = [
        dose(event_id=event_id, batch_date=FEB)
        for event_id in ("a", "", "copy", "copy", "copy", None, None)
    ]
    doses += [dose(event_id=None, batch_date=MAR)] * 2
    table = warehouse.bronze(DOSING_EVENTS)
    table.load(
        with_batch_branch(make_df(spark, DOSING_EVENTS.schema, doses)),
        [CLEAN, MIXED, SPOILED],
    )
    outcomes = values(
        table.outcomes(), "branch_name", "published_count", "quarantined_count"
    )
    assert outcomes == [(CLEAN, 0, 0), (MIXED, 2, 5), (SPOILED, 0, 2)]
    assert values(table.main(), "event_id") == ["", "a"]
    assert values(table.quarantine(), "event_id") == ["copy"] * 3 + [None] * 4


@pytest.mark.parametrize("steps_done", [1, 2, 3])
def test_load_resumes_from_last_completed_step(warehouse, batches, steps_done):
    table = warehouse.bronze(DOSING_EVENTS)
    branch_names = table.stage(batches.filter("batch_date < '2025-03-01'"))
    for step in [table.audit, table.publish][: steps_done - 1]:
        step(branch_names)
    warehouse.bronze(DOSING_EVENTS).load(batches)
    assert stored(warehouse) == (PUBLISHED, EXPECTED_QUARANTINE)


def test_reloading_published_batches_writes_nothing(warehouse, batches, tmp_path):
    warehouse.bronze(DOSING_EVENTS).load(batches)
    files_before = set(tmp_path.rglob("*"))
    warehouse.bronze(DOSING_EVENTS).load(batches)
    assert set(tmp_path.rglob("*")) == files_before


def test_restaging_overwrites_branch_unless_published(warehouse, batches):
    table = warehouse.bronze(DOSING_EVENTS)
    table.audit(table.stage(batches.filter("batch_date = '2025-02-28'")))
    table.stage(batches.filter("batch_date = '2025-02-28' AND event_id = 'a'"))
    assert values(table.staged(MIXED), "event_id") == ["a"]
    with pytest.raises(BranchStateError):
        table.publish([MIXED])

    table.audit([MIXED])
    table.publish([MIXED])
    with pytest.raises(BranchStateError):
        table.stage(batches)
    assert stored(warehouse) == ([("a", FEB)], [])


def test_empty_batch_is_published_but_not_fast_forwarded(warehouse, batches):
    table = warehouse.bronze(DOSING_EVENTS)
    table.load(batches.limit(0), [CLEAN])
    assert values(table.outcomes(), "state", "published_count", "fast_forwarded") == [
        ("published", 0, False)
    ]


def test_table_keeps_and_enforces_original_schema(warehouse, batches):
    table = warehouse.bronze(DOSING_EVENTS).create_if_missing(SITES.schema)
    assert table.schema == DOSING_EVENTS.schema
    with pytest.raises(ValueError):
        table.stage(batches.drop("trial_id"))


def test_outcome_is_unchanged_when_audit_failures_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    table = publish_feed(
        warehouse,
        DOSING_EVENTS,
        make_df(spark, DOSING_EVENTS.schema, [*DOSES, DOSES[1]]),
    )
    assert values(table.main(), "event_id") == ["a", "a"]
    assert values(table.quarantine(), "event_id") == ["b", "b", "c", None]


@pytest.fixture
def quarantined_shipments(spark, warehouse) -> AuditedTable:
    records = [
        shipment(shipment_id="fine"),
        shipment(shipment_id="misspelt", carrier=" COLDWYN"),
        shipment(shipment_id="copied", carrier="coldwyn", batch_date=FEB),
        shipment(shipment_id="copied", batch_date=FEB),
        *[shipment(shipment_id="unapproved", carrier="Gullwick Vans")] * 2,
    ]
    return publish_feed(warehouse, SHIPMENTS, make_df(spark, SHIPMENTS.schema, records))


def _assert_replayed(table: AuditedTable) -> None:
    assert values(table.main(), "shipment_id", "carrier", "batch_date") == [
        ("copied", "Coldwyn", FEB),
        ("fine", "Coldwyn", JAN),
        ("misspelt", "Coldwyn", JAN),
    ]
    assert values(
        table.quarantine(), "shipment_id", "source_rows", "failure_reason"
    ) == [("unapproved", 2, "expect_column_values_to_be_in_set(carrier)")]


def test_replay_releases_repaired_rows_exactly_once(warehouse, quarantined_shipments):
    first_replay_df = replay_quarantine(quarantined_shipments, respell_carriers)
    assert values(first_replay_df.filter("released"), "shipment_id", "source_rows") == [
        ("copied", 2),
        ("misspelt", 1),
    ]
    second_replay_df = replay_quarantine(warehouse.bronze(SHIPMENTS), respell_carriers)
    assert values(second_replay_df, "shipment_id", "released") == [
        ("unapproved", False)
    ]
    _assert_replayed(warehouse.bronze(SHIPMENTS))


def test_interrupted_replay_leaves_quarantine_unchanged(
    warehouse, quarantined_shipments, crash
):
    with crash(before_commit=3):
        replay_quarantine(quarantined_shipments, respell_carriers)
    assert warehouse.bronze(SHIPMENTS).quarantine().count() == 5
    replay_quarantine(warehouse.bronze(SHIPMENTS), respell_carriers)
    _assert_replayed(warehouse.bronze(SHIPMENTS))
