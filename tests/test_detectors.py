"""Boundary tests for the three anomaly detectors, with hand-calculated expected values."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby

import pytest

from tests.records import (
    NAN,
    at,
    dose,
    make_df,
    make_temperature_log,
    shipment,
    site,
    values,
)
from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, SITES
from vialtrace.operators.detectors import judge_doses, judge_shipments, judge_sites
from vialtrace.runtime import create_small_df

COLD_CHAIN_COLUMNS = (
    "is_breach",
    "breach_duration_minutes",
    "max_excursion_c",
    "severity",
    "breach_start",
)
NO_BREACH = (False, 0.0, 0.0, "none", None)

# Temperature logs and expected verdicts for shipments with a required range of 2 to 8 degrees Celsius.
COLD_CHAIN_CASES = {
    "null log": (None, NO_BREACH),
    "empty log": ([], NO_BREACH),
    "readings on the bounds": (
        make_temperature_log((0, 2.0), (45, 8.0), (90, 8.0)),
        NO_BREACH,
    ),
    "lone spike": (make_temperature_log((0, 5.0), (45, 30.0), (90, 5.0)), NO_BREACH),
    "in-range reading ends a run": (
        make_temperature_log((0, 9.0), (45, 5.0), (90, 9.0)),
        NO_BREACH,
    ),
    "NaN counts as in range": (
        make_temperature_log((0, 9.0), (45, NAN), (90, 9.0)),
        NO_BREACH,
    ),
    "just too short": (
        make_temperature_log((0, 20.0), (29.99, 20.0)),
        (False, 30.0, 0.0, "none", None),
    ),
    "exactly the threshold": (
        make_temperature_log((0, 9.0), (30, 9.0)),
        (True, 30.0, 1.0, "medium", at(0)),
    ),
    "high by duration": (
        make_temperature_log((0, 9.0), (45, 9.0)),
        (True, 45.0, 1.0, "high", at(0)),
    ),
    "critical by duration": (
        make_temperature_log((0, 9.0), (60, 9.0)),
        (True, 60.0, 1.0, "critical", at(0)),
    ),
    "high by peak": (
        make_temperature_log((0, 11.0), (30, 9.0)),
        (True, 30.0, 3.0, "high", at(0)),
    ),
    "critical by cold peak": (
        make_temperature_log((0, 1.0), (30, -3.0)),
        (True, 30.0, 5.0, "critical", at(0)),
    ),
    "graded before rounding": (
        make_temperature_log((0, 10.999), (44.99, 9.0)),
        (True, 45.0, 3.0, "medium", at(0)),
    ),
    "halves go to even": (
        make_temperature_log((0, 8.125), (30.25, 8.1)),
        (True, 30.2, 0.12, "medium", at(0)),
    ),
    "run changes sides": (
        make_temperature_log((0, 9.0), (30, 0.0)),
        (True, 30.0, 2.0, "medium", at(0)),
    ),
    "unusable entries are skipped": (
        [
            *make_temperature_log((0, 9.0), (10, None), (None, 5.0)),
            None,
            *make_temperature_log((30, 9.0)),
        ],
        (True, 30.0, 1.0, "medium", at(0)),
    ),
    "unsorted": (
        make_temperature_log((30, 9.0), (60, 5.0), (0, 9.0)),
        (True, 30.0, 1.0, "medium", at(0)),
    ),
    "equal times keep their order": (
        make_temperature_log((30, 9.0), (30, 5.0), (0, 9.0), (90, 9.0)),
        (True, 30.0, 1.0, "medium", at(0)),
    ),
    "earliest of equal runs": (
        make_temperature_log((0, 9.0), (30, 9.0), (40, 5.0), (50, 20.0), (80, 20.0)),
        (True, 30.0, 1.0, "medium", at(0)),
    ),
    "peak of the longest run only": (
        make_temperature_log((0, 40.0), (5, 40.0), (10, 5.0), (20, 9.0), (55, 9.0)),
        (True, 35.0, 1.0, "medium", at(20)),
    ),
}


def _shipments(spark, records):
    return SHIPMENTS.enrich(make_df(spark, SHIPMENTS.schema, records))


@pytest.fixture(scope="module")
def cold_chain_verdicts(spark):
    records = [
        shipment(shipment_id=name, temperature_log=log)
        for name, (log, _) in COLD_CHAIN_CASES.items()
    ]
    verdicts = values(
        judge_shipments(_shipments(spark, records)), "shipment_id", *COLD_CHAIN_COLUMNS
    )
    return {row[0]: row[1:] for row in verdicts}


@pytest.mark.parametrize("case", COLD_CHAIN_CASES)
def test_cold_chain_verdict(cold_chain_verdicts, case):
    assert cold_chain_verdicts[case] == COLD_CHAIN_CASES[case][1]


def test_cold_chain_verdict_is_null_for_invalid_temperature_range(spark):
    invalid_ranges = [
        None,
        [],
        [2.0],
        [2.0, None],
        [2.0, NAN],
        [float("-inf"), 8.0],
        [2.0, 8.0, 8.0],
    ]
    verdicts_df = judge_shipments(
        _shipments(
            spark, [shipment(required_temp_range=bounds) for bounds in invalid_ranges]
        )
    )
    assert values(verdicts_df, *COLD_CHAIN_COLUMNS) == [(None,) * 5] * len(
        invalid_ranges
    )


def test_severity_thresholds_scale_with_breach_minutes(spark):
    shipments_df = _shipments(
        spark, [shipment(temperature_log=make_temperature_log((0, 9.0), (90, 9.0)))]
    )
    severities = [
        values(judge_shipments(shipments_df, minutes), "severity")[0]
        for minutes in (45, 60, 90, 91)
    ]
    assert severities == ["critical", "high", "medium", "none"]
    with pytest.raises(ValueError):
        judge_shipments(shipments_df, 0)


def test_accepts_timestamps_and_dates_as_iso_strings(spark):
    log = [
        {"timestamp": ts, "temp_c": 9}
        for ts in ("2025-01-06T00:45:00Z", "2025-01-06T02:00:00.000000+02:00")
    ]
    schema = "temperature_log array<struct<timestamp: string, temp_c: int>>, min_c double, max_c double"
    logs_df = create_small_df(
        spark, [{"temperature_log": log, "min_c": 2, "max_c": 8}], schema
    )
    assert values(judge_shipments(SHIPMENTS.typed(logs_df)), *COLD_CHAIN_COLUMNS) == [
        (True, 45.0, 1.0, "high", at(0))
    ]

    record = dose(scheduled_date="2025-01-10", actual_date="2025-01-14T23:59:00")
    doses_df = create_small_df(
        spark,
        [record],
        "scheduled_date string, actual_date string, protocol_deviation_flag boolean",
    )
    assert values(judge_doses(DOSING_EVENTS.typed(doses_df)), "delta_days") == [4.0]


def test_longest_run_matches_brute_force_on_random_logs(spark):
    rng = random.Random(3)
    logs = [
        [
            (
                rng.randint(0, 20) * 10,
                rng.choice([0.0, 5.0, 9.0, 12.0, 14.0, NAN, None]),
            )
            for _ in range(size % 15)
        ]
        for size in range(600)
    ]

    def find_longest_run(readings):
        ordered = sorted(
            (reading for reading in readings if reading[1] is not None),
            key=lambda reading: reading[0],
        )
        runs = [
            list(run)
            for out_of_range, run in groupby(ordered, lambda r: r[1] < 2 or r[1] > 8)
            if out_of_range
        ]
        longest = max(runs, key=lambda run: run[-1][0] - run[0][0], default=None)
        return (
            (
                at(longest[0][0]),
                at(longest[-1][0]),
                max(max(2 - t, t - 8) for _, t in longest),
            )
            if longest
            else (None,) * 3
        )

    records = [
        shipment(shipment_id=f"{n:04d}", temperature_log=make_temperature_log(*log))
        for n, log in enumerate(logs)
    ]
    actual_df = judge_shipments(_shipments(spark, records)).select(
        "shipment_id", "longest_run.*"
    )
    assert [
        row[1:]
        for row in values(actual_df, "shipment_id", "run_start", "run_end", "peak_c")
    ] == [find_longest_run(log) for log in logs]


def _run_dosing_detector(spark, deltas_and_flags, **settings):
    scheduled_date = dose()["scheduled_date"]
    records = [
        dose(
            event_id=f"{n:02d}",
            actual_date=scheduled_date + timedelta(days=delta),
            protocol_deviation_flag=flag,
        )
        for n, (delta, flag) in enumerate(deltas_and_flags)
    ]
    verdicts_df = judge_doses(make_df(spark, DOSING_EVENTS.schema, records), **settings)
    return [
        row[1:]
        for row in values(
            verdicts_df, "event_id", "is_deviation", "delta_days", "severity", "source"
        )
    ]


def test_dosing_verdicts(spark):
    cases = {
        (3, False): (False, 3.0, "none", "none"),
        (-3, None): (False, -3.0, "none", "none"),
        (3, True): (True, 3.0, "medium", "flag"),
        (4, False): (True, 4.0, "medium", "date_window"),
        (-5, True): (True, -5.0, "medium", "both"),
        (-6, False): (True, -6.0, "high", "date_window"),
        (8, None): (True, 8.0, "high", "date_window"),
        (9, True): (True, 9.0, "critical", "both"),
    }
    assert _run_dosing_detector(spark, cases) == list(cases.values())


def test_zero_day_window_makes_date_deviation_critical_and_flag_only_medium(spark):
    verdicts = _run_dosing_detector(
        spark, [(0, False), (0, True), (-1, False)], window_days=0
    )
    assert [severity for _, _, severity, _ in verdicts] == [
        "none",
        "medium",
        "critical",
    ]


def test_dosing_verdict_is_null_when_a_date_is_missing(spark):
    doses_df = make_df(
        spark,
        DOSING_EVENTS.schema,
        [dose(actual_date=None, protocol_deviation_flag=True)],
    )
    assert values(
        judge_doses(doses_df), "is_deviation", "delta_days", "severity", "source"
    ) == [(None,) * 4]


def test_site_id_is_extracted_only_from_well_formed_patient_id(spark):
    ids = [
        "PT-SITE-042-3",
        "PT-SITE-1-1\n",
        " PT-SITE-1-1",
        "pt-site-1-1",
        "PT-SITE-1-",
        "PT-SITE-١-1",
    ]
    doses_df = DOSING_EVENTS.enrich(
        make_df(
            spark,
            DOSING_EVENTS.schema,
            [dose(patient_id=patient_id) for patient_id in ids],
        )
    )
    assert values(doses_df, "site_id") == ["SITE-042"] + [None] * 5


@pytest.mark.parametrize(
    "enrolled, days_open, days_left, expected",
    [
        (100, 50, -10, ("COMPLETE", 0.0, 100.0, 0, 0.0)),
        (50, 100, 100, ("ON_TRACK", 0.5, 100.0, 100, 0.0)),
        (80, 40, 100, ("ON_TRACK", 2.0, 280.0, 100, 0.0)),
        (25, 100, 100, ("AT_RISK", 0.25, 50.0, 100, 0.5)),
        (0, 100, 100, ("AT_RISK", 0.0, 0.0, 100, 1.0)),
        (25, 0, 100, ("AT_RISK", 0.0, 25.0, 100, 0.75)),
        (25, -5, 100, ("AT_RISK", 0.0, 25.0, 100, 0.75)),
        (75, 100, 0, ("MISSED", 0.75, 75.0, 0, 0.25)),
        (75, 100, -9, ("MISSED", 0.75, 75.0, 0, 0.25)),
        (None, 100, 100, (None,) * 5),
    ],
)
def test_enrollment_verdict_for_target_of_100(
    spark, enrolled, days_open, days_left, expected
):
    today = date(2025, 6, 1)
    report = site(
        enrollment_actual=enrolled,
        enrollment_start_date=today - timedelta(days=days_open),
        enrollment_deadline=today + timedelta(days=days_left),
    )
    verdicts_df = judge_sites(make_df(spark, SITES.schema, [report]), today)
    columns = (
        "status",
        "pace_per_day",
        "projected_final",
        "days_remaining",
        "risk_score",
    )
    assert values(verdicts_df, *columns) == [expected]


def test_enrollment_verdict_includes_rounded_metrics(spark):
    verdicts_df = judge_sites(make_df(spark, SITES.schema, [site()]), date(2025, 4, 1))
    rounded_columns = (
        "pace_per_day_rounded",
        "projected_final_rounded",
        "risk_score_rounded",
    )
    assert values(verdicts_df, *rounded_columns) == [(0.1111, 40.44, 0.5956)]


def test_enrollment_as_of_date_defaults_to_today(spark):
    sites_df = make_df(
        spark,
        SITES.schema,
        [site(enrollment_deadline=date.today() + timedelta(days=10))],
    )
    assert values(judge_sites(sites_df), "days_remaining") == [10]
