"""Audit a non-feed table against a caller-defined expectation suite."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from vialtrace.operators.audit import Audit, failure_reason
from vialtrace.operators.expectations import Suite
from vialtrace.warehouse.layout import Warehouse


@dataclass(frozen=True)
class AuditSplit:
    """The stored output of an audit, split into valid and invalid rows.

    Attributes:
        valid: The rows that passed, unchanged.
        invalid: The rows that failed, with their ``failure_reason``.
        failed_ids: One row per failing non-null id: ``record_id`` as a string, ``row_count`` and ``failure_reason``.
    """

    valid: DataFrame
    invalid: DataFrame
    failed_ids: DataFrame


def split_table(
    warehouse: Warehouse, table_name: str, df: DataFrame, suite: Suite
) -> AuditSplit:
    """Audit ``df`` as one batch and write valid and invalid rows to separate partitions in a single pass."""
    table = warehouse.gold(
        table_name, partition_by="IF(failed_rules IS NULL, 'valid', 'invalid')"
    )
    table.overwrite(Audit(df, suite).judged_rows())

    invalid_df = table.read(["invalid"])
    reason = failure_reason().alias("failure_reason")
    failed_ids_df = (
        invalid_df.filter(isnotnull(suite.id_column))
        .groupBy(col(suite.id_column).cast("string").alias("record_id"), "failed_rules")
        .agg(count("*").alias("row_count"))
        .select("record_id", "row_count", reason)
    )
    return AuditSplit(
        table.read(["valid"]).select(*df.columns),
        invalid_df.select(*df.columns, reason),
        failed_ids_df,
    )
