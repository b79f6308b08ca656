"""A table of the latest row per id, maintained by upserting published batches."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from vialtrace.operators.joins import broadcast_if_small, broadcast_or_salted_join
from vialtrace.warehouse.branches import BRANCH_COLUMN, extract_branch_name
from vialtrace.warehouse.table import Table

log = logging.getLogger(__name__)


def _recency_key() -> Column:
    return struct("batch_date", BRANCH_COLUMN)


def _version_aggregates() -> dict[str, Column]:
    """Return the per-id aggregates: version count, first batch date and latest recency key."""
    return {
        "_versions": F.sum("versions"),
        "_first": F.min("first_batch_date"),
        "_latest": F.max(_recency_key()),
    }


def _keep_latest_version(versions_df: DataFrame) -> DataFrame:
    """Keep each id's latest row, given the :func:`_version_aggregates` columns, which may be null for single-row ids."""
    history_columns = {
        "versions": coalesce("_versions", "versions"),
        "first_batch_date": coalesce("_first", "first_batch_date"),
    }
    is_latest = isnull("_latest") | (col("_latest") == _recency_key())
    return (
        versions_df.filter(is_latest)
        .withColumns(history_columns)
        .drop("_versions", "_first", "_latest")
    )


class CurrentTable(Table):
    """Holds each id's row with the latest ``batch_date``, plus ``versions`` and ``first_batch_date``.

    The table is partitioned by the latest row's batch date, and a merge rewrites only the files that
    contain an incoming id. The names of merged branches are committed with the rows, so merges are
    idempotent and order-independent. If two branches with the same date contain the same id, the
    branch whose name sorts last takes precedence.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str) -> None:
        super().__init__(spark, path, partition_by="batch_date")
        self.id_column = id_column

    @property
    def merged(self) -> set[str]:
        """The names of the branches merged into the table."""
        return set(self.marks.get("merged", ()))

    def merge(
        self,
        published_df: DataFrame,
        branches: Collection[str],
        offered: DataFrame | None = None,
    ) -> None:
        """Upsert rows: insert new ids and replace existing ones with later versions.

        Args:
            published_df: Audited rows with ``batch_date`` and ``_branch``, at most one per id and branch.
            branches: All source branches of those rows.
            offered: The pre-audit rows, if ``published_df`` is audited on the fly rather than materialized.
                Passing them ensures that ``published_df`` is evaluated only once.
        """
        new_branches = sorted(set(branches) - self.merged)
        if already_merged := sorted(self.merged.intersection(branches)):
            log.warning(
                "%s: the rows offered for %s are ignored, as these were merged before",
                self.path,
                already_merged,
            )
        if self.exists and not new_branches:
            return
        if already_merged:
            published_df = published_df.filter(
                extract_branch_name(BRANCH_COLUMN).isin(new_branches)
            )
        versions_df = self._as_versions(published_df)
        affected_files = self.files_holding(
            (published_df if offered is None else offered).select(self.id_column)
        )
        if affected_files:
            versions_df = versions_df.unionByName(self.read_files(affected_files))
        latest_df = (
            self._winners_in_place(versions_df)
            if offered is None
            else self._winners(versions_df)
        )
        self.replace_files(
            affected_files, latest_df, merged=sorted(self.merged.union(new_branches))
        )

    def retract(
        self,
        withdrawn_df: DataFrame,
        branches: Collection[str],
        remaining_df: DataFrame,
    ) -> None:
        """Roll back the given branches, leaving the table as if they had never been merged.

        Args:
            withdrawn_df: The rows that were merged from ``branches``.
            remaining_df: The rows of all other merged branches. Only the affected ids are rebuilt.
        """
        if self.merged.isdisjoint(branches):
            return
        affected_ids = broadcast_if_small(withdrawn_df.select(self.id_column))
        affected_files = self.files_holding(affected_ids)
        unaffected_df = self.read_files(affected_files).join(
            affected_ids, self.id_column, "left_anti"
        )
        rebuilt_df = self._winners(
            self._as_versions(
                remaining_df.join(affected_ids, self.id_column, "left_semi")
            )
        )
        self.replace_files(
            affected_files,
            unaffected_df.unionByName(rebuilt_df),
            merged=sorted(self.merged.difference(branches)),
        )

    @staticmethod
    def _as_versions(published_df: DataFrame) -> DataFrame:
        return published_df.selectExpr(
            "*", "1L AS versions", "batch_date AS first_batch_date"
        )

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        """Keep each id's latest row using a window. Shuffles once, unless the audit already partitioned by id."""
        id_window = Window.partitionBy(self.id_column)
        return _keep_latest_version(
            versions_df.withColumns(
                {
                    name: agg_expr.over(id_window)
                    for name, agg_expr in _version_aggregates().items()
                }
            )
        )

    def _winners_in_place(self, versions_df: DataFrame) -> DataFrame:
        """Keep each id's latest row, resolving the few duplicate ids from their keys to avoid shuffling full rows."""
        duplicate_ids = (
            versions_df.groupBy(self.id_column)
            .agg(
                count("*").alias("_rows"),
                *[
                    agg_expr.alias(name)
                    for name, agg_expr in _version_aggregates().items()
                ],
            )
            .filter("_rows > 1")
            .drop("_rows")
        )
        return _keep_latest_version(
            broadcast_or_salted_join(
                versions_df, duplicate_ids, [self.id_column], "left"
            )
        )
