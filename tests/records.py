"""Factories for valid test records with overridable fields. All values are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vialtrace.runtime import create_small_df

JAN = date(2025, 1, 31)
FEB = date(2025, 2, 28)
MAR = date(2025, 3, 31)
APR = date(2025, 4, 30)
START = datetime(2025, 1, 6, tzinfo=UTC)
NAN = float("nan")


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_temperature_log(*readings: tuple[float | None, float | None]) -> list[dict]:
    """Build a temperature log from (minutes after START, degrees Celsius) pairs."""
    return [
        {"timestamp": None if minute is None else at(minute), "temp_c": temp_c}
        for minute, temp_c in readings
    ]


def site(**changes) -> dict:
    return {
        "site_id": "SITE-1",
        "trial_id": "TRIAL-1",
        "country": "Ostrenia",
        "enrollment_target": 100,
        "enrollment_actual": 10,
        "enrollment_deadline": date(2025, 12, 31),
        "enrollment_start_date": date(2025, 1, 1),
        "batch_date": JAN,
    } | changes


def shipment(**changes) -> dict:
    return {
        "shipment_id": "SHP-1",
        "trial_id": "TRIAL-1",
        "origin_site": "DEPOT-A",
        "destination_site": "SITE-1",
        "carrier": "Coldwyn",
        "ship_timestamp": at(0),
        "expected_arrival": at(600),
        "actual_arrival": at(660),
        "temperature_log": make_temperature_log((0, 5.0), (45, 5.5)),
        "required_temp_range": [2.0, 8.0],
        "batch_date": JAN,
    } | changes


def dose(**changes) -> dict:
    return {
        "event_id": "EVT-1",
        "patient_id": "PT-SITE-1-1",
        "trial_id": "TRIAL-1",
        "scheduled_date": date(2025, 1, 10),
        "actual_date": date(2025, 1, 10),
        "protocol_deviation_flag": False,
        "batch_date": JAN,
    } | changes


def make_reading_message(
    reading_id: int, minute: float, temp_c: float | None, delay: float = 1, **changes
) -> dict:
    return {
        "reading_id": reading_id,
        "shipment_id": "SHP-1",
        "measured_at": at(minute),
        "temp_c": temp_c,
        "received_at": at(minute + delay),
    } | changes


def notice(notice_id: int, minute: float, **changes) -> dict:
    return {
        "notice_id": notice_id,
        "shipment_id": "SHP-1",
        "destination_site": "SITE-1",
        "expected_arrival": at(600),
        "required_temp_range": [2.0, 8.0],
        "received_at": at(minute),
    } | changes


def make_df(spark: SparkSession, schema: StructType, records: list[dict]) -> DataFrame:
    return create_small_df(spark, records, schema.toDDL())


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns or SQL expressions as sorted tuples (nulls last), or as scalars for a single column."""
    table = df.selectExpr(*columns).toArrow()
    sorted_rows = sorted(
        zip(*(column.to_pylist() for column in table)),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows
