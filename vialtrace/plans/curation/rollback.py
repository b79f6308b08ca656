"""Roll back a published batch that contains bad data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from vialtrace.feeds import Feed
from vialtrace.plans.curation.transform import update_silver
from vialtrace.warehouse.branches import BranchState, batch_branch_name
from vialtrace.warehouse.layout import Warehouse


def roll_back_batch(warehouse: Warehouse, feed: Feed, batch_date: date) -> DataFrame:
    """Remove a batch from main and revert its silver records to their latest remaining versions.

    Rows released from the batch's quarantine are also removed. Gold tables are updated by the next transform.
    The rollback is idempotent.

    Returns:
        One row per record published by the batch, with its current silver values. The
        ``outcome`` is ``unaffected`` if a later batch had superseded the record, ``reverted`` if an
        earlier version was restored, and ``removed`` if no version remains.
    """
    bronze = warehouse.bronze(feed)
    completed_branches = bronze.names_in(BranchState.PUBLISHED, BranchState.WITHDRAWN)
    batch_branches = [
        name
        for name in completed_branches
        if name.startswith(batch_branch_name(batch_date))
    ]
    bronze.withdraw(batch_branches)
    silver = update_silver(warehouse, feed)

    outcome = (
        when(isnull("batch_date"), "removed")
        .when(col("batch_date") > lit(batch_date), "unaffected")
        .otherwise("reverted")
    )
    withdrawn_ids_df = bronze.passed(batch_branches).select(feed.id_column).distinct()
    return withdrawn_ids_df.join(silver.read(), feed.id_column, "left").withColumn(
        "outcome", outcome
    )
