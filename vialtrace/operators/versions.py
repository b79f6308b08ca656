"""Deduplicate records across batches, keeping the latest version of each.

The audit passes at most one row per ID and batch. A window over an ID's published rows is
therefore bounded by the number of batches, no matter how skewed the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from vialtrace.operators.audit import Audit
from vialtrace.operators.joins import without


def get_latest_versions(published: DataFrame, id_column: str) -> DataFrame:
    """Return the published row with the latest ``batch_date`` for each ID, with all its columns."""
    latest_batch_date = F.max("batch_date").over(Window.partitionBy(id_column))
    return (
        published.withColumn("_latest", latest_batch_date)
        .filter("batch_date = _latest")
        .drop("_latest")
    )


def get_latest_wide_rows(audit: Audit) -> DataFrame:
    """Return the latest valid row for each ID, for jobs that need a large column such as a full log.

    Superseded and duplicate versions are identified from their keys alone. If those keys are small enough
    to broadcast, the wide rows are not shuffled at all; otherwise they are shuffled once.
    """
    id_window = Window.partitionBy(audit.suite.id_column)
    excluded_keys = (
        audit.findings()
        .withColumn(
            "_winner", F.max(when(col("is_valid"), col("batch_date"))).over(id_window)
        )
        .filter("IF(is_valid, batch_date < _winner, row_count > 1)")
        .select(*audit.record_key)
    )
    return without(audit.sound_rows(), excluded_keys, audit.record_key)
