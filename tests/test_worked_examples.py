"""Boundary tests for report queries, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from tests.records import (
    APR,
    FEB,
    JAN,
    MAR,
    NAN,
    at,
    dose,
    make_temperature_log,
    make_reading_message,
    shipment,
    site,
    values,
)
from tests.studies import MINUTES_PER_DAY, write_study
from vialtrace.catalog import discover_queries

MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given tables."""
    return lambda query_name, **tables: discover_queries()[query_name](
        spark, str(write_study(tmp_path, tables))
    )


def warm(
    shipment_id: str, start_minute: float = 0, end_minute: float = 30, **overrides
) -> dict:
    """Build a shipment that is one degree above its required range between the given minute offsets."""
    return shipment(
        shipment_id=shipment_id,
        temperature_log=make_temperature_log((start_minute, 9.0), (end_minute, 9.0)),
        **overrides,
    )


def test_tracker_reading_matches_nearest_logged_reading_within_ten_minutes(report):
    shipments = [
        shipment(temperature_log=make_temperature_log((20, 6.0), (0, 4.0), (20, 7.0))),
        shipment(shipment_id="unpaired"),
    ]
    equidistant = make_reading_message(1, 10, 5.0)
    at_tolerance = make_reading_message(2, 30, 3.0)
    past_tolerance = make_reading_message(3, 30.001, 5.0)
    other_messages = [
        equidistant,
        make_reading_message(4, 0, 50.1),
        make_reading_message(5, 500, 5.0, shipment_id="unpaired"),
    ]
    result_df = report(
        "tracker_log_agreement",
        shipments=shipments,
        tracker_readings=[equidistant, at_tolerance, past_tolerance, *other_messages],
    )
    assert values(result_df, "*") == [
        ("SHP-1", 3, 2, 4.0, 5.0, 2.0, 3.0),
        ("unpaired", 1, 0, None, None, None, None),
    ]


def test_dose_matches_latest_shipment_as_of_dose_date(report):
    shipments = [
        shipment(shipment_id="a", actual_arrival=at(2 * MINUTES_PER_DAY - 1)),
        warm("b", actual_arrival=at(2 * MINUTES_PER_DAY - 1)),
        shipment(
            shipment_id="c",
            actual_arrival=at(10 * MINUTES_PER_DAY),
            required_temp_range=None,
        ),
    ]
    doses = [
        dose(event_id=f"day {day}", actual_date=date(2025, 1, day))
        for day in (6, 7, 15, 16)
    ]
    doses += [
        dose(event_id="other trial", trial_id="TRIAL-2"),
        dose(event_id="no site", patient_id="unknown"),
    ]
    result_df = report("doses_after_breach", shipments=shipments, dosing_events=doses)
    actual = values(
        result_df, "event_id", "shipment_id", "severity", "days_since_arrival"
    )
    assert actual == [("day 15", "b", "medium", 8), ("day 7", "b", "medium", 0)]


def test_overlapping_breaches_sharing_carrier_or_depot_form_one_incident(report):
    shipments = [
        warm("c", 0, 30, carrier="Coldwyn", origin_site="A"),
        warm("b", 30, 60, carrier="Coldwyn", origin_site="B"),
        warm("a", 60, 90, carrier="Elkmoor", origin_site="B"),
        warm("just after", 90.001, 130, carrier="Elkmoor", origin_site="B"),
        warm("unrelated", 0, 90, carrier="Aerolume", origin_site="C"),
        warm("too brief", 80, 109, carrier="Elkmoor", origin_site="B"),
    ]
    assert values(report("breach_incidents", shipments=shipments), "*") == [
        *[(shipment_id, "a", 3, at(0), at(90)) for shipment_id in "abc"],
        ("just after", "just after", 1, at(90.001), at(130)),
        ("unrelated", "unrelated", 1, at(0), at(90)),
    ]


def test_thermal_exposure_forward_fills_readings(report):
    readings = [(0, 8.0), (10, 10.0), (40, 20.0), (40, 1.5), (100, 2.0), (200, 30.0)]
    shipments = [
        shipment(temperature_log=make_temperature_log(*readings)),
        shipment(shipment_id="x", required_temp_range=None),
    ]
    mean_rate = sum(math.exp(-10_000 / (temp_c + 273.15)) for _, temp_c in readings) / 6
    (actual,) = values(report("thermal_exposure", shipments=shipments), "*")
    assert actual == pytest.approx(
        ("SHP-1", 6, 60, 30, 2 * 30 + 0.5 * 60, -10_000 / math.log(mean_rate) - 273.15)
    )


def test_drift_compares_smoothed_delay_distributions_clamped_to_ten_days(report):
    delays_by_batch = {JAN: [10, 0], FEB: [365, 9]}
    doses = [
        dose(
            event_id=str(delay),
            batch_date=batch_date,
            actual_date=date(2025, 1, 10) + timedelta(delay),
        )
        for batch_date in delays_by_batch
        for delay in delays_by_batch[batch_date]
    ]
    jan_row, feb_row = values(
        report("batch_drift", dosing_events=[*doses, dose(trial_id=None)]), "*"
    )
    # The 0-day and 9-day bins swap proportions of 1.5/12.5 and 0.5/12.5; all other bins are unchanged.
    assert jan_row == (JAN, 2, 0, None) and feb_row == (
        FEB,
        2,
        2,
        pytest.approx(2 * math.log(3) / 12.5),
    )


def test_weeks_start_on_monday_and_rolling_rate_spans_four_weeks(report):
    shipments = [
        warm("sunday night", actual_arrival=at(MINUTES_PER_WEEK - 0.001)),
        shipment(shipment_id="monday", actual_arrival=at(MINUTES_PER_WEEK)),
        shipment(
            shipment_id="unjudged",
            actual_arrival=at(MINUTES_PER_WEEK),
            required_temp_range=None,
        ),
        warm("much later", actual_arrival=at(6 * MINUTES_PER_WEEK)),
    ]
    weekly_metrics = [
        (1, 1, 1, 1),
        (1, 0, 0, 0.5),
        *[(0, 0, None, rate) for rate in (0.5, 0.5, 0, None)],
        (1, 1, 1, 1),
    ]
    expected = [
        ("Coldwyn", at(week * MINUTES_PER_WEEK).date(), *row)
        for week, row in enumerate(weekly_metrics)
    ]
    assert values(report("weekly_breach_trend", shipments=shipments), "*") == expected


def test_log_is_flagged_fahrenheit_if_never_in_range_but_mostly_in_range_after_conversion(
    report,
):
    logs = {
        "mostly": [41, 46, 47],
        "hot": [41, 41, 51],
        "half": [41, 47],
        "once in range": [41, 41, 8],
    }
    shipments = [
        shipment(
            shipment_id=shipment_id,
            temperature_log=make_temperature_log(*enumerate(log)),
        )
        for shipment_id, log in logs.items()
    ]
    result_df = report("fahrenheit_logs", shipments=shipments)
    actual = values(
        result_df,
        "shipment_id",
        "readings",
        "in_range_if_fahrenheit",
        "looks_plausible",
    )
    assert actual == [("hot", 3, 2, False), ("mostly", 3, 2, True)]


def test_enrollment_count_is_stale_only_if_below_earlier_published_count(report):
    counts_by_batch = {
        JAN: 5,
        FEB: 5,
        MAR: 9,
        APR: 5,
        date(2025, 5, 31): 8,
        date(2025, 6, 30): 9,
    }
    sites = [
        site(batch_date=batch_date, enrollment_actual=count)
        for batch_date, count in counts_by_batch.items()
    ]
    quarantined_site = site(
        batch_date=date(2024, 12, 31), enrollment_actual=50, country=None
    )
    actual = values(
        report("stale_enrollment_counts", sites=[*sites, quarantined_site]), "*"
    )
    assert actual == [
        ("SITE-1", APR, 5, 9, FEB),
        ("SITE-1", date(2025, 5, 31), 8, 9, None),
    ]


def test_dosed_patients_are_counted_as_of_report_date(report):
    first_dose_dates = {
        1: [JAN, JAN],
        2: [date(2025, 1, 1), date(2025, 2, 1)],
        3: [date(2024, 12, 31)],
    }
    sites = [
        site(site_id=f"SITE-{site_num}", enrollment_actual=1)
        for site_num in first_dose_dates
    ]
    doses = [
        dose(
            event_id=f"{site_num} {patient} {visit}",
            patient_id=f"PT-SITE-{site_num}-{patient}",
            actual_date=dose_date,
        )
        for site_num, dose_dates in first_dose_dates.items()
        for patient, dose_date in enumerate(dose_dates)
        for visit in range(2)
    ]
    result_df = report("enrollment_dosing_mismatch", sites=sites, dosing_events=doses)
    assert values(result_df, "site_id", "dosed_patients", "dosed_before_opening") == [
        ("SITE-1", 2, 0),
        ("SITE-3", 1, 1),
    ]


def test_tracker_faults_are_counted_once_per_distinct_message(report):
    messages = [
        make_reading_message(1, 0, 50.0, delay=0),
        make_reading_message(2, 0, -50.0, delay=MINUTES_PER_DAY),
        *[make_reading_message(3, 0, NAN, delay=-2)] * 3,
    ]
    messages += [
        make_reading_message(4, 0, 50.1, delay=MINUTES_PER_DAY + 0.001),
        make_reading_message(5, 0, None, measured_at=None),
    ]
    assert values(report("tracker_health", tracker_readings=messages), "*") == [
        ("SHP-1", 5, 2, 3, 1, 1, 1, -2.0)
    ]


def test_breach_requires_thirty_minutes_out_of_range_per_sensor(report):
    durations = {
        "both": (30, 30),
        "log_only": (30, 29.9),
        "tracker_only": (29.9, 30),
        "neither": (29.9, 29.9),
    }
    shipments = [
        warm(shipment_id, 0, log_minutes)
        for shipment_id, (log_minutes, _) in durations.items()
    ]
    reading_times = [
        (shipment_id, 60 + offset)
        for shipment_id, (_, tracker_minutes) in durations.items()
        for offset in (0, tracker_minutes)
    ]
    messages = [
        make_reading_message(reading_id, minute, 9.0, shipment_id=shipment_id)
        for reading_id, (shipment_id, minute) in enumerate(reading_times)
    ]
    result_df = report(
        "tracker_breach_coverage", shipments=shipments, tracker_readings=messages
    )
    actual = values(result_df, "shipment_id", "seen_by", "hours_before_arrival")
    assert actual == [
        ("both", "both", 10),
        ("log_only", "log_only", None),
        ("tracker_only", "tracker_only", 10),
    ]
