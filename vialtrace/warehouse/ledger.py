"""Ingestion ledger of the files loaded into a feed's main table, with line counts by outcome."""

from __future__ import annotations

from pyspark.sql.functions import col, count, count_if

from vialtrace.warehouse.audited import AuditedTable
from vialtrace.warehouse.branches import (
    BRANCH_COLUMN,
    LATE_MARKER,
    BranchPart,
    BranchState,
    extract_branch_name,
)
from vialtrace.warehouse.table import Table

LINE_COUNT_COLUMNS = {
    BranchPart.SKIPPED: "skipped_lines",
    BranchPart.REJECTED: "rejected_lines",
    BranchPart.VALID: "published_count",
    BranchPart.QUARANTINE: "quarantined_count",
}


class FileLedger(Table):
    """One row per loaded file, with its line counts as of load time.

    Counts are computed from the stored rows of finished branches, so nothing is lost if a job fails between
    publishing and recording: the next call to :meth:`record` backfills the missing entries.
    """

    def record(self, table: AuditedTable) -> None:
        """Append the files of all finished branches not yet recorded, in a single commit."""
        finished_branches = table.names_in(BranchState.PUBLISHED, BranchState.WITHDRAWN)
        new_branches = sorted(
            set(finished_branches).difference(self.marks.get("branches", ()))
        )
        if self.exists and not new_branches:
            return
        lines_by_file = table.line_fates(new_branches).groupBy(
            "batch_date",
            "landed_as",
            "file_name",
            extract_branch_name(BRANCH_COLUMN).alias("branch_name"),
        )
        count_exprs = (
            count_if(col("fate") == part.value).alias(name)
            for part, name in LINE_COUNT_COLUMNS.items()
        )
        file_counts = lines_by_file.agg(count("*").alias("line_count"), *count_exprs)
        self.append(
            file_counts.withColumn("is_late", col("branch_name").contains(LATE_MARKER)),
            branches=finished_branches,
        )
