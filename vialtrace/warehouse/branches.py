"""Branches: the named batches of an audited table, and their lifecycle states."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring_index

# The column that holds a row's source branch.
BRANCH_COLUMN = "_branch"
BATCH_BRANCH_PREFIX = "batch-"
# Separates the branch name in that column from an optional section, such as a file. Sections are audited separately.
SECTION_SEPARATOR = "/"
# These mark a branch that holds late-arriving files, or repaired rows, for the branch named before the marker.
LATE_MARKER = ".late-"
REPLAY_MARKER = ".replay-"


class BranchState(StrEnum):
    """The lifecycle states of a branch, in order."""

    STAGED = "staged"
    AUDITED = "audited"
    PUBLISHED = "published"
    WITHDRAWN = "withdrawn"


class BranchPart(StrEnum):
    """The categories of rows stored for a branch."""

    STAGED = "staged"
    SKIPPED = "skipped"
    REJECTED = "rejected"
    VALID = "valid"
    QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Branch:
    """Metadata for one branch.

    Attributes:
        folders: The folder of each non-empty :class:`BranchPart`.
        valid_rows, invalid_rows, rejected_lines: Counts from the audit; 0 until it has run.
        retries: The branch whose quarantined rows this one replays after a repair.
    """

    name: str
    state: str = BranchState.STAGED
    folders: dict[str, str] = field(default_factory=dict)
    valid_rows: int = 0
    invalid_rows: int = 0
    rejected_lines: int = 0
    retries: str | None = None

    @property
    def is_finished(self) -> bool:
        """Whether the branch has completed the publish step, even if it had no valid rows."""
        return self.state in (BranchState.PUBLISHED, BranchState.WITHDRAWN)

    @property
    def is_faultless(self) -> bool:
        """Whether the branch is non-empty and all rows passed the audit, so main can reuse the staged files."""
        return self.valid_rows > 0 and self.invalid_rows == 0

    @property
    def published_rows(self) -> int:
        """The number of this branch's rows currently in main."""
        return self.valid_rows if self.state == BranchState.PUBLISHED else 0

    def is_delivery_of(self, batch_name: str) -> bool:
        """Check whether this branch is an original delivery, on time or late, of the given batch."""
        return not self.retries and self.name.partition(LATE_MARKER)[0] == batch_name

    def follows(self, other: Branch) -> bool:
        """Check whether this branch holds late-arriving rows for a batch of which ``other`` is an earlier delivery."""
        batch_name, late_marker, _ = self.name.partition(LATE_MARKER)
        return (
            bool(late_marker)
            and other.is_delivery_of(batch_name)
            and other.name < self.name.partition(REPLAY_MARKER)[0]
        )

    def outcome(self) -> dict[str, str | int | bool]:
        """Return the branch's state and row counts, keyed by report column name."""
        return {
            "branch_name": self.name,
            "state": str(self.state),
            "rejected_lines": self.rejected_lines,
            "published_count": self.published_rows,
            "quarantined_count": self.invalid_rows,
            "fast_forwarded": self.is_faultless and self.published_rows > 0,
        }


def batch_branch_name(batch_date: date) -> str:
    """Return the branch name for a batch date."""
    return f"{BATCH_BRANCH_PREFIX}{batch_date}"


def with_batch_branch(df: DataFrame) -> DataFrame:
    """Assign each row to the branch of its ``batch_date``."""
    return df.withColumn(
        BRANCH_COLUMN,
        concat(lit(BATCH_BRANCH_PREFIX), col("batch_date").cast("string")),
    )


def extract_branch_name(column: str) -> Column:
    """Extract the branch name from a column such as ``_branch``, dropping any section suffix."""
    return substring_index(column, SECTION_SEPARATOR, 1)


def collect_branch_names(df: DataFrame) -> list[str]:
    """Return the sorted, distinct branch names in ``df``. Collects one name per batch to the driver."""
    return sorted(
        name
        for (name,) in df.select(extract_branch_name(BRANCH_COLUMN))
        .distinct()
        .collect()
    )
