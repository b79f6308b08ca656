"""Definitions of a study's three feeds: schemas, data quality rules and derived silver columns.

The suites only check for invalid data. Temperature excursions, late doses and slow enrollment are
valid records that must reach the anomaly detectors, so they are not quarantined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vialtrace.functions.dosing import extract_site_id
from vialtrace.functions.instants import hours_between
from vialtrace.functions.readings import has_implausible_reading, range_bounds
from vialtrace.operators.audit import Audit
from vialtrace.operators.expectations import (
    Between,
    InSet,
    NotNull,
    PairGreater,
    Suite,
    Unique,
)

# Carriers approved to transport study shipments.
APPROVED_CARRIERS = (
    "Aerolume",
    "Brisko Freight",
    "Coldwyn",
    "Dovrane Express",
    "Elkmoor",
    "Fjellpost Medical",
)


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A source dataset that is ingested in dated batches.

    Attributes:
        name: Name used for the feed's tables and directories.
        record_schema: Schema of a record, in CSV column order.
        suite: Data quality rules that a record must pass to be published.
        label_table: Table of ground-truth labels, used only for training and scoring.
        anomaly_label: Column in the label table that marks true anomalies.
        enrich: Adds the derived silver columns. Safe to apply to unaudited rows.
    """

    name: str
    record_schema: StructType
    suite: Suite
    label_table: str
    anomaly_label: str
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def id_column(self) -> str:
        """Name of the record ID column."""
        return self.suite.id_column

    @property
    def schema(self) -> StructType:
        """The record schema with ``batch_date`` appended."""
        return StructType(
            [*self.record_schema.fields, StructField("batch_date", DateType())]
        )

    @property
    def is_wide(self) -> bool:
        """Whether the feed has array columns, which make an extra ID scan cheaper than shuffling full rows."""
        return any(
            isinstance(field.dataType, ArrayType) for field in self.record_schema
        )

    @property
    def label_schema(self) -> StructType:
        """Schema of the label table."""
        flag_fields = dict.fromkeys((self.anomaly_label, "data_defect"), BooleanType())
        return make_schema(**{self.id_column: StringType()}, **flag_fields)

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast the feed columns present in ``df`` to their declared types.

        ISO strings are parsed as dates and timestamps, including in nested log entries, and timestamps in
        date columns are truncated to the date. Values that fail to cast become null for the audit to catch.
        """
        fields = [field for field in self.schema if field.name in df.columns]
        return df.withColumns(
            {field.name: col(field.name).try_cast(field.dataType) for field in fields}
        )

    def audit(self, df: DataFrame) -> Audit:
        """Audit incoming rows, validating each ``batch_date`` independently."""
        return Audit(df, self.suite, ["batch_date"])


def _enrich_shipments(shipments: DataFrame) -> DataFrame:
    min_c, max_c = range_bounds(col("required_temp_range"))
    return shipments.withColumns(
        {
            "delay_hours": hours_between("expected_arrival", "actual_arrival"),
            "min_c": min_c,
            "max_c": max_c,
            "reading_count": array_size("temperature_log"),
        }
    )


def _enrich_doses(doses: DataFrame) -> DataFrame:
    return doses.withColumn("site_id", extract_site_id("patient_id"))


SITES = Feed(
    name="sites",
    record_schema=make_schema(
        site_id=StringType(),
        trial_id=StringType(),
        country=StringType(),
        enrollment_target=IntegerType(),
        enrollment_actual=IntegerType(),
        enrollment_deadline=DateType(),
        enrollment_start_date=DateType(),
    ),
    suite=Suite(
        id_column="site_id",
        rules=(
            NotNull("site_id"),
            NotNull("trial_id"),
            NotNull("country"),
            NotNull("enrollment_deadline"),
            NotNull("enrollment_start_date"),
            Unique("site_id"),
            Between("enrollment_actual", minimum=0),
            Between("enrollment_target", minimum=1),
            PairGreater("enrollment_deadline", "enrollment_start_date"),
        ),
    ),
    label_table="site_labels",
    anomaly_label="at_risk",
)

SHIPMENTS = Feed(
    name="shipments",
    record_schema=make_schema(
        shipment_id=StringType(),
        trial_id=StringType(),
        origin_site=StringType(),
        destination_site=StringType(),
        carrier=StringType(),
        ship_timestamp=TimestampType(),
        expected_arrival=TimestampType(),
        actual_arrival=TimestampType(),
        temperature_log=ArrayType(
            make_schema(timestamp=TimestampType(), temp_c=DoubleType())
        ),
        required_temp_range=ArrayType(DoubleType()),
    ),
    suite=Suite(
        id_column="shipment_id",
        rules=(
            NotNull("shipment_id"),
            NotNull("trial_id"),
            NotNull("origin_site"),
            NotNull("destination_site"),
            NotNull("carrier"),
            NotNull("ship_timestamp"),
            NotNull("expected_arrival"),
            NotNull("actual_arrival"),
            Unique("shipment_id"),
            InSet("carrier", APPROVED_CARRIERS),
            InSet("has_implausible_reading", (False,)),
            PairGreater("actual_arrival", "ship_timestamp"),
        ),
        derived={
            "has_implausible_reading": lambda: has_implausible_reading(
                col("temperature_log")
            )
        },
    ),
    label_table="shipment_labels",
    anomaly_label="cold_chain_breach",
    enrich=_enrich_shipments,
)

DOSING_EVENTS = Feed(
    name="dosing_events",
    record_schema=make_schema(
        event_id=StringType(),
        patient_id=StringType(),
        trial_id=StringType(),
        scheduled_date=DateType(),
        actual_date=DateType(),
        protocol_deviation_flag=BooleanType(),
    ),
    suite=Suite(
        id_column="event_id",
        rules=(
            NotNull("event_id"),
            NotNull("patient_id"),
            NotNull("trial_id"),
            NotNull("scheduled_date"),
            NotNull("actual_date"),
            NotNull("protocol_deviation_flag"),
            Unique("event_id"),
        ),
    ),
    label_table="dosing_labels",
    anomaly_label="deviation",
    enrich=_enrich_doses,
)

FEEDS = (SITES, SHIPMENTS, DOSING_EVENTS)
