"""Generators for small study datasets used in tests.

All data is synthetic, and some extract lines are deliberately malformed. Values are drawn from
small sets on the rules' boundaries, so that ties, duplicates and edge cases are common.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.records import (
    NAN,
    at,
    dose,
    make_temperature_log,
    make_reading_message,
    notice,
    shipment,
    site,
)
from vialtrace.feeds import DOSING_EVENTS, FEEDS, SHIPMENTS, SITES, Feed
from vialtrace.study import EXTRACT_LINE_SCHEMA
from vialtrace.trackers import NOTICE_SCHEMA, TRACKER_SCHEMA

SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    **{feed.label_table: feed.label_schema for feed in FEEDS},
    "tracker_readings": TRACKER_SCHEMA,
    "dispatch_notices": NOTICE_SCHEMA,
    "extract_lines": EXTRACT_LINE_SCHEMA,
}
BATCH_DATES = [
    date(2024, 12, 15),
    date(2025, 6, 30),
    date(2025, 9, 30),
    date(2025, 11, 30),
    date(2025, 12, 31),
]
EXTRACT_BATCH_DATES = [date(2025, 12, 31), date(2026, 1, 10), date(2026, 1, 20)]
FILE_NAMES = [
    "a.csv",
    "_hidden.csv",
    "sub/dir/b c%2F.csv",
    "再確認 *?[x].csv",
    "",
    "long" * 90,
]
TRIAL_IDS = ["TRIAL-1", "TRIAL-1", "TRIAL-1", "TRIAL-2", "trial-1 ", ""]
MINUTES_PER_DAY = 24 * 60


def write_study(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all study tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def _random_site(rng: random.Random, batch_date: date) -> dict:
    return site(
        site_id=f"SITE-{rng.randint(1, 70)}",
        trial_id=rng.choice(TRIAL_IDS),
        country=rng.choice(
            ["Bélvanie", " BÉLVANIE ", 'Korvath, "Republic" of', "\tOstrenia", ""]
        ),
        enrollment_target=rng.choice([100, 100, 100, 100, 1, 0, 2**31 - 1]),
        enrollment_actual=rng.choice([0, 30, 50, 99, 100, 150, -1, 2**31 - 1]),
        enrollment_start_date=rng.choice(
            [date(2025, 1, 1)] * 5 + [date(2025, 12, 31), date(2026, 2, 1)]
        ),
        enrollment_deadline=rng.choice(
            [date(2026, 12, 30)] * 5 + [date(2025, 12, 31), date(2025, 9, 1)]
        ),
        batch_date=batch_date,
    )


def _departure_minute(shipment_number: int) -> int:
    """Return the departure time in minutes. Departures form a few clusters, one spanning a DST transition."""
    return [0, 3, 27, 61, 300][
        shipment_number % 5
    ] * MINUTES_PER_DAY + shipment_number // 5 * 45


def _random_temperature_log(
    rng: random.Random, minute: float
) -> list[dict | None] | None:
    readings, temp_c = [], 5.0
    for _ in range(rng.choice([0, 1, 2, 20, 40, 40])):
        minute += rng.choice([0, 10, 15, 15, 15, 20, 0.05, 91])
        if rng.random() < 0.35:
            temp_c = rng.choice(
                [2.0, 5.0, 8.0, 8.125, 8.375, 11.0, 13.0, 1.0, 0.0, -0.0, 50.0, -50.0]
            )
        readings.append((minute, temp_c))
    if rng.random() < 0.04:
        readings = [
            (reading_minute, abs(temp_c) % 10 * 1.8 + 32)
            for reading_minute, temp_c in readings
        ]
    log: list[dict | None] = make_temperature_log(*readings)
    for bad_reading in [
        None,
        *make_temperature_log((None, 20.0), (minute, None), (minute - 2000, 9.0)),
    ]:
        if rng.random() < 0.2:
            log.insert(rng.randint(0, len(log)), bad_reading)
    if rng.random() < 0.08:
        log += make_temperature_log(
            (
                rng.choice([minute, None]),
                rng.choice([-999.0, NAN, 50.5, -273.15, float("inf")]),
            )
        )
    if rng.random() < 0.2:
        rng.shuffle(log)
    return log


def _random_shipment(rng: random.Random, batch_date: date) -> dict:
    shipment_number = rng.randint(1, 400)
    departure_minute = _departure_minute(shipment_number)
    edge_case_range = rng.choice(
        [[8.0, 2.0], [2.0], [], [2.0, None], [2.0, NAN], [2.0, 8.0, 9.0], [5.0, 5.0]]
    )
    edge_case_carrier = rng.choice(
        [" coldwyn ", "ELKMOOR", "El\N{KELVIN SIGN}moor", "", 'Hob & Tarn, "Cool"']
    )
    return shipment(
        shipment_id=f"SHP-{shipment_number}",
        trial_id=rng.choice(TRIAL_IDS),
        origin_site=rng.choice(
            ["DEPOT-A", "DEPOT-A", "DEPOT-A", "DEPOT-B", "DEPOT-C", "depot/a\\"]
        ),
        destination_site=f"SITE-{rng.choice([1, 1, 2, 3, 99])}",
        carrier=rng.choice(
            ["Coldwyn", "Coldwyn", "Elkmoor", "Aerolume"] * 2 + [edge_case_carrier]
        ),
        ship_timestamp=at(departure_minute),
        expected_arrival=at(departure_minute + 600),
        actual_arrival=at(
            departure_minute
            + rng.choice(
                [600, 600, 590, 610.0001] * 6
                + [0, 900, MINUTES_PER_DAY, 9 * MINUTES_PER_DAY]
            )
        ),
        temperature_log=_random_temperature_log(rng, departure_minute),
        required_temp_range=rng.choice([[2.0, 8.0]] * 6 + [edge_case_range]),
        batch_date=batch_date,
    )


def _random_dose(rng: random.Random, batch_date: date) -> dict:
    scheduled_date = at(0).date() + timedelta(
        days=rng.choice([0, 3, 27, 61, 300]) + rng.randint(0, 15)
    )
    actual_date = scheduled_date + timedelta(
        days=rng.choice([0] * 10 + [3, -3, 4, -4, 6, -9, 11, 365])
    )
    malformed_patient_id = rng.choice(
        ["PT-SITE-1-1 ", "pt-site-1-1", "PT-SITE-١-1", "PT-SITE--1", "unknown", ""]
    )
    return dose(
        event_id=rng.choice(["EVT-", "EVT-", "EVT-", "ＥＶＴ-", "𝐄VT-"])
        + str(rng.randint(1, 300)),
        patient_id=rng.choice(
            [f"PT-SITE-{rng.choice([1, 1, 2, 3, 99])}-{rng.randint(1, 2)}"] * 9
            + [malformed_patient_id]
        ),
        trial_id=rng.choice(TRIAL_IDS),
        scheduled_date=scheduled_date,
        actual_date=(
            actual_date if rng.random() < 0.99 else rng.choice([date.min, date.max])
        ),
        protocol_deviation_flag=rng.random() < 0.1,
        batch_date=batch_date,
    )


def _generate_feed_rows(
    rng: random.Random, feed: Feed, batch_dates: list[date], rows_per_batch: int
) -> list[dict]:
    make_row = {
        SITES: _random_site,
        SHIPMENTS: _random_shipment,
        DOSING_EVENTS: _random_dose,
    }[feed]
    rows = [
        make_row(rng, batch_date)
        for batch_date in batch_dates
        for _ in range(rows_per_batch)
    ]
    for row in rows:
        if row.get("patient_id", "").startswith("PT-SITE-3-"):
            row["protocol_deviation_flag"] = True
        row.update(
            {name: None for name in feed.record_schema.names if rng.random() < 0.015}
        )
    return rows + rng.choices(rows, k=len(rows) // 25)


def _to_csv_line(feed: Feed, record: dict) -> str:
    def serialize(value):
        if isinstance(value, datetime):
            return value.astimezone(
                timezone(timedelta(hours=-5, minutes=-30))
            ).isoformat()
        return (
            json.dumps(value, default=serialize) if isinstance(value, list) else value
        )

    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        serialize(record[name]) for name in feed.record_schema.names
    )
    return buffer.getvalue()


def _generate_extract_lines(rng: random.Random) -> list[dict]:
    lines = [
        ("notes", EXTRACT_BATCH_DATES[0], "notes.csv", "a,b"),
        ("sites", date(2026, 2, 1), "void.csv", None),
    ]
    for feed in FEEDS:
        header = ",".join(feed.record_schema.names)
        lines.append(
            (feed.name, date(2026, 1, 25), f"{feed.name} without records", header)
        )
        for record in _generate_feed_rows(rng, feed, EXTRACT_BATCH_DATES, 40):
            csv_line = _to_csv_line(feed, record)
            truncated_line = csv_line[: rng.randint(0, len(csv_line))]
            invalid_value_line = csv_line.replace(",2025-01-0", ",2025-02-3").replace(
                "False", "unsure"
            )
            malformed_line = rng.choice(
                [
                    truncated_line,
                    truncated_line,
                    invalid_value_line,
                    csv_line + ",resent",
                    header,
                    "",
                    " ",
                    None,
                ]
            )
            file_name = (
                rng.choice(FILE_NAMES)
                if feed is DOSING_EVENTS
                else f"{feed.name}-{rng.randint(1, 2)}.csv"
            )
            lines.append(
                (
                    feed.name,
                    record["batch_date"],
                    file_name,
                    malformed_line if rng.random() < 0.25 else csv_line,
                )
            )
    columns = ("feed", "batch_date", "file_name", "line_text")
    return [
        dict(zip(columns, line), line_no=line_no)
        for line_no, line in enumerate(lines, 1)
    ]


def _messages(rng: random.Random) -> list[dict]:
    messages = []
    reading_ids = iter(rng.sample(range(10_000), 10_000))
    for shipment_number in [*range(1, 16), 999]:
        minute = _departure_minute(shipment_number)
        temp_c = 5.0
        for _ in range(500 if shipment_number < 5 else 30):
            minute += rng.choice([0, 2.5, 5, 5, 10, 15, 15, 30, 60, 61])
            if rng.random() < (0.005 if shipment_number < 3 else 0.3):
                temp_c = rng.choice([5.0, 8.0, 9.0, 11.0, 13.0, 1.0])
            reported_temp_c = (
                temp_c if rng.random() < 0.95 else rng.choice([None, NAN, -999.0, 50.0])
            )
            delay = rng.choice(
                [
                    0,
                    1,
                    1,
                    1,
                    1,
                    1,
                    300,
                    MINUTES_PER_DAY,
                    MINUTES_PER_DAY,
                    MINUTES_PER_DAY + 0.001,
                    -1,
                    -30 * MINUTES_PER_DAY,
                ]
            )
            messages.append(
                make_reading_message(
                    next(reading_ids),
                    minute,
                    reported_temp_c,
                    delay,
                    shipment_id=f"SHP-{shipment_number}",
                )
            )
    for message in messages:
        message.update(
            {
                name: None
                for name in ("shipment_id", "measured_at")
                if rng.random() < 0.01
            }
        )
    return messages + rng.choices(messages, k=200)


def _notices(rng: random.Random) -> list[dict]:
    temp_ranges = [[2.0, 8.0]] * 4 + [
        [8.0, 12.0],
        [0.0, 11.0],
        [8.0, 2.0],
        [2.0],
        [2.0, NAN],
        [None, 8.0],
        None,
    ]
    notices = [
        notice(
            notice_id,
            _departure_minute(shipment_number := rng.randint(2, 20))
            + rng.choice(
                [-600, 0, 0, 45, 300, 2 * MINUTES_PER_DAY, 100 * MINUTES_PER_DAY]
            ),
            shipment_id=rng.choice(
                [f"SHP-{shipment_number}"] * 8 + [f"shp-{shipment_number}", None]
            ),
            destination_site=rng.choice(["SITE-1", "SITE-2", None]),
            required_temp_range=rng.choice(temp_ranges),
        )
        for notice_id in rng.sample(range(1_000), 70)
    ]
    return notices + rng.choices(notices, k=10)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables for a study in which nearly every row is an edge case."""
    rng = random.Random(seed)
    tables = {
        feed.name: _generate_feed_rows(
            rng, feed, BATCH_DATES, 35 if feed is SITES else 100
        )
        for feed in FEEDS
    }
    # Add a fully valid final batch for the sites that most shipments and doses reference.
    final_batch = {"batch_date": date(2026, 1, 5)}
    tables[SITES.name] += [
        site(site_id="SITE-1", enrollment_actual=1, **final_batch),
        site(
            site_id="SITE-2",
            enrollment_actual=None,
            enrollment_start_date=date(2025, 2, 1),
            **final_batch,
        ),
    ]
    for feed in FEEDS:
        record_ids = sorted({row[feed.id_column] for row in tables[feed.name]} - {None})
        tables[feed.label_table] = [
            {
                feed.id_column: record_id,
                feed.anomaly_label: rng.random() < 0.3,
                "data_defect": rng.random() < 0.3,
            }
            for record_id in [*record_ids[::2], ' in "no" feed\n', ""]
        ]
    tables |= {
        "extract_lines": _generate_extract_lines(rng),
        "tracker_readings": _messages(rng),
    }
    return tables | {"dispatch_notices": _notices(rng)}
