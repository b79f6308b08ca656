"""Audit incoming batches and upsert them directly into a table of current records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vialtrace.anomalies import COLD_CHAIN, Detector
from vialtrace.feeds import Feed
from vialtrace.settings import Settings
from vialtrace.warehouse.branches import (
    BRANCH_COLUMN,
    collect_branch_names,
    with_batch_branch,
)
from vialtrace.warehouse.current import CurrentTable


def merge_records(table: CurrentTable, feed: Feed, source_df: DataFrame) -> None:
    """Audit complete batches and upsert the valid rows. Batches that were already merged are skipped."""
    batches = with_batch_branch(source_df)
    valid_df = feed.enrich(feed.audit(batches).valid_rows(in_place=feed.is_wide))
    table.merge(
        valid_df,
        collect_branch_names(batches),
        offered=None if feed.is_wide else batches,
    )


def merge_verdicts(
    table: CurrentTable, detector: Detector, source_df: DataFrame, settings: Settings
) -> None:
    """Like :func:`merge_records`, but add the verdict columns and drop ``temperature_log``."""
    batches = with_batch_branch(source_df)
    verdicts = detector.judge(detector.feed.enrich(batches), settings)
    valid_df = detector.feed.audit(verdicts).valid_rows().drop("temperature_log")
    table.merge(valid_df, collect_branch_names(batches), offered=batches)


def refresh_cold_chain(
    table: CurrentTable, source_df: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert the verdicts of new shipment batches into an existing table, and return the changes.

    Returns one row per shipment whose stored verdict now comes from those batches, with an ``outcome`` of
    ``inserted``, ``regraded`` or ``same_grade``. Idempotent: a rerun changes nothing and returns no rows.
    """
    snapshot = table.at_version(table.version)
    merge_verdicts(table, COLD_CHAIN, source_df, settings)
    changed_partitions = table.partitions_changed_since(snapshot)
    old_df = snapshot.read(changed_partitions).selectExpr(
        "shipment_id", "severity AS old_severity", "true AS was_known"
    )
    new_df = table.read(changed_partitions).filter(
        col(BRANCH_COLUMN).isin(sorted(table.merged - snapshot.merged))
    )
    return new_df.join(old_df, "shipment_id", "left").selectExpr(
        "shipment_id",
        """CASE WHEN was_known IS NULL THEN 'inserted' WHEN severity <=> old_severity THEN 'same_grade'
           ELSE 'regraded' END AS outcome""",
        "old_severity",
        "severity AS new_severity",
        "breach_duration_minutes",
    )
