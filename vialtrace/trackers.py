"""Schemas and validation for live trackers: secondary sensors on some shipments that report through a gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, TimestampType

from vialtrace.feeds import make_schema
from vialtrace.functions.readings import PLAUSIBLE_MAX_C, PLAUSIBLE_MIN_C, is_plausible
from vialtrace.operators.expectations import (
    Between,
    NotNull,
    PairGreater,
    Suite,
    Unique,
)

# measured_at uses the tracker's clock and received_at the gateway's. The gateway also assigns
# reading_id, and a redelivered message is an exact duplicate.
TRACKER_SCHEMA = make_schema(
    reading_id=LongType(),
    shipment_id=StringType(),
    measured_at=TimestampType(),
    temp_c=DoubleType(),
    received_at=TimestampType(),
)

# A depot's dispatch notice for a shipment, sent through the same gateway. Updates contain all fields.
NOTICE_SCHEMA = make_schema(
    notice_id=LongType(),
    shipment_id=StringType(),
    destination_site=StringType(),
    expected_arrival=TimestampType(),
    required_temp_range=ArrayType(DoubleType()),
    received_at=TimestampType(),
)

# Allowed lateness for streaming jobs. Messages delayed longer are included only in batch reports.
MAX_DELAY_HOURS = 24

TRACKER_SUITE = Suite(
    id_column="reading_id",
    rules=(
        NotNull("shipment_id"),
        NotNull("measured_at"),
        Unique("reading_id"),
        Between("temp_c", PLAUSIBLE_MIN_C, PLAUSIBLE_MAX_C),
        PairGreater("received_at", "measured_at"),
    ),
)


def get_valid_readings(messages: DataFrame) -> DataFrame:
    """Return deduplicated readings that have a shipment id, a measurement time and a plausible temperature."""
    is_valid = (
        isnotnull("shipment_id")
        & isnotnull("measured_at")
        & is_plausible(col("temp_c"))
    )
    return (
        messages.filter(is_valid)
        .select("reading_id", "shipment_id", "measured_at", "temp_c")
        .distinct()
    )
