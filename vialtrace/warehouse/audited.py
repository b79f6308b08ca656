"""Write-audit-publish: rows become visible in main only after they pass the audit.

A batch goes through three separately committed steps, so an interrupted load can resume from any point:

1. *Stage* writes the batch to a branch that is not visible in main.
2. *Audit* reads the branch back and quarantines invalid rows with their failure reasons.
3. *Publish* makes the valid rows visible in main. A fully valid batch is fast-forwarded: main references
   the staged files and nothing is copied. Otherwise the branch is retained as a record of the raw delivery.

Each step processes all of its batches in the same Spark jobs.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from vialtrace.operators.audit import Audit, failure_reason
from vialtrace.operators.expectations import Suite
from vialtrace.operators.joins import broadcast_or_salted_join, estimate_row_bytes
from vialtrace.operators.unions import union_tagged
from vialtrace.runtime import create_small_df
from vialtrace.warehouse.branches import (
    BRANCH_COLUMN,
    Branch,
    BranchPart,
    BranchState,
    collect_branch_names,
    extract_branch_name,
)
from vialtrace.warehouse.manifest import Manifest

log = logging.getLogger(__name__)

QUARANTINED_FROM = "_quarantined_from_branch"
FILE_METADATA_COLUMNS = ("file_name string", "landed_as string")
OUTCOME_COLUMNS = """table_name string, branch_name string, state string, rejected_lines long,
    published_count long, quarantined_count long, fast_forwarded boolean"""


class BranchStateError(RuntimeError):
    """Raised on an invalid branch state transition."""


class AuditedTable:
    """A main table together with its branches, quarantine and rejected lines.

    Args:
        path: The table directory. Its last path component is the table name.
        suite: The validation rules that rows must pass to be published.
    """

    def __init__(self, spark: SparkSession, path: str, suite: Suite) -> None:
        self.spark = spark
        self.name = posixpath.basename(path.rstrip("/"))
        self.suite = suite
        self._manifest = Manifest(spark, path)
        self.branches = {
            entry["name"]: Branch(**entry)
            for entry in self._manifest.content.get("branches", ())
        }

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self._manifest.version > 0

    @property
    def schema(self) -> StructType:
        """The schema the table was created with."""
        if not self.exists:
            raise FileNotFoundError(f"The table {self.name} has not been created")
        return StructType.fromJson(self._manifest.content["schema"])

    def create_if_missing(self, schema: StructType) -> AuditedTable:
        """Create an empty main table and quarantine. An existing table keeps its schema and rows."""
        if not self.exists:
            self._manifest.commit(schema=schema.jsonValue(), branches=[])
        return self

    def names_in(self, *states: BranchState) -> list[str]:
        """Return the sorted names of the branches in any of the given states."""
        return sorted(
            name for name, branch in self.branches.items() if branch.state in states
        )

    def load(self, df: DataFrame, names: Sequence[str] | None = None) -> None:
        """Stage, audit and publish batches, resuming each from where a previous run stopped.

        Finished batches are skipped, so loading is idempotent. See :meth:`stage` for
        the arguments.
        """
        already_audited = set(
            self.names_in(
                BranchState.AUDITED, BranchState.PUBLISHED, BranchState.WITHDRAWN
            )
        )
        if names is None and not already_audited:
            names = new_names = self.stage(df)
        else:
            names = collect_branch_names(df) if names is None else names
            new_names = [name for name in names if name not in already_audited]
            if new_names:
                self.stage(
                    (
                        df
                        if len(new_names) == len(names)
                        else df.filter(
                            extract_branch_name(BRANCH_COLUMN).isin(new_names)
                        )
                    ),
                    new_names,
                )
        self.audit(new_names)
        self.publish(names)

    def stage(
        self,
        df: DataFrame,
        names: Iterable[str] = (),
        retries: Mapping[str, str] | None = None,
    ) -> list[str]:
        """Write rows to their branches without publishing them, and return the branch names.

        Restaging an unpublished branch overwrites its rows. Restaging a published branch raises an
        error, because its rows would change without an audit.

        Args:
            df: Rows with the table's columns and ``_branch``. Rows with a non-null ``rejected_line``
                (an optional column) are stored as rejected lines, with their ``file_name``, and not audited.
                Rows flagged ``is_skipped`` are stored only for counting.
            names: Branches to register even if they have no rows.
            retries: Maps each branch of repaired rows to the branch they were quarantined from.
        """
        mismatched_columns = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        } - set(df.dtypes)
        if mismatched_columns:
            raise ValueError(
                f"Rows for {self.name} lack the columns {sorted(mismatched_columns)}"
            )
        part = lit(BranchPart.STAGED.value)
        if "rejected_line" in df.columns:
            part = when(isnull("rejected_line"), part).otherwise(
                BranchPart.REJECTED.value
            )
        if "is_skipped" in df.columns:
            part = when(col("is_skipped"), BranchPart.SKIPPED.value).otherwise(part)
        folders = {name: {} for name in names} | self._write_parts(df, part)

        already_published = sorted(
            set(folders).intersection(
                self.names_in(BranchState.PUBLISHED, BranchState.WITHDRAWN)
            )
        )
        if already_published:
            raise BranchStateError(
                f"{self.name}: can't stage onto the published branches {already_published}"
            )
        self._commit(
            Branch(name, folders=folders[name], retries=(retries or {}).get(name))
            for name in folders
        )
        return sorted(folders)

    def audit(self, names: Iterable[str]) -> None:
        """Audit the stored rows of each staged branch independently and quarantine the invalid ones.

        A branch of late-arriving files must also not duplicate an id already delivered for its batch.
        """
        staged_branches = [
            branch
            for branch in self._named(names)
            if branch.state == BranchState.STAGED
        ]
        if not staged_branches:
            return
        audit = self._audit_of(staged_branches)
        findings_df = (
            audit.findings(with_totals=True)
            .filter("is_total OR NOT is_valid")
            .persist()
        )
        try:
            branch_stats = self._tally(staged_branches, findings_df)
            audited_branches = [
                self._counted(branch, branch_stats.get(branch.name))
                for branch in staged_branches
            ]
            branches_with_failures = [
                branch for branch in audited_branches if branch.invalid_rows
            ]
            folders = {}
            if branches_with_failures:
                shared_bytes = sum(
                    stats.shared_bytes for stats in branch_stats.values()
                )
                validated_df = self._audit_of(branches_with_failures).judged_rows(
                    audit.shared_failures(findings_df), shared_bytes
                )
                part = when(isnull("failed_rules"), BranchPart.VALID.value).otherwise(
                    BranchPart.QUARANTINE.value
                )
                folders = self._write_parts(validated_df, part)
        finally:
            findings_df.unpersist()
        self._commit(
            replace(branch, folders=branch.folders | folders.get(branch.name, {}))
            for branch in audited_branches
        )
        for branch in branches_with_failures:
            log.warning(
                "%s: quarantined %d rows of %s",
                self.name,
                branch.invalid_rows,
                branch.name,
            )

    def publish(self, names: Iterable[str]) -> None:
        """Atomically publish the valid rows of audited branches to main. No data is moved."""
        pending_branches = [
            branch for branch in self._named(names) if not branch.is_finished
        ]
        unaudited = [
            branch.name
            for branch in pending_branches
            if branch.state != BranchState.AUDITED
        ]
        if unaudited:
            raise BranchStateError(
                f"{self.name}: can't publish {unaudited} before the audit"
            )
        self._commit(
            replace(branch, state=BranchState.PUBLISHED) for branch in pending_branches
        )
        for branch in pending_branches:
            log.info(
                "%s: published %d rows of %s", self.name, branch.valid_rows, branch.name
            )

    def withdraw(self, names: Iterable[str]) -> None:
        """Atomically remove published branches from main.

        Their rows are retained, and the branches stay finished so that later loads don't republish them.
        """
        branches = self._named(names)
        unpublished = [branch.name for branch in branches if not branch.is_finished]
        if unpublished:
            raise BranchStateError(
                f"{self.name}: can't withdraw {unpublished}, which were never published"
            )
        self._commit(
            replace(branch, state=BranchState.WITHDRAWN) for branch in branches
        )

    def main(self) -> DataFrame:
        """Return the published rows, each with its source ``_branch``."""
        return self.passed(self.names_in(BranchState.PUBLISHED))

    def passed(self, names: Iterable[str], *extra_columns: str) -> DataFrame:
        """Return the given branches' rows that passed the audit, whether or not they are currently published.

        ``extra_columns`` are DDL definitions of staged columns that are not in the table schema.
        """
        branches = self._named(names)
        parts = [
            BranchPart.STAGED if branch.is_faultless else BranchPart.VALID
            for branch in branches
        ]
        return self._read(zip(branches, parts), *extra_columns)

    def staged(self, *names: str) -> DataFrame:
        """Return only the given branches' rows, exactly as they were staged."""
        return self._read((branch, BranchPart.STAGED) for branch in self._named(names))

    def open_quarantines(self) -> list[Branch]:
        """Return the branches with quarantined rows that no published repair has superseded."""
        effective_branches = [
            branch
            for branch in self.branches.values()
            if branch.is_finished or not branch.retries
        ]
        retried_names = {branch.retries for branch in effective_branches}
        return [
            branch
            for branch in effective_branches
            if branch.invalid_rows and branch.name not in retried_names
        ]

    def quarantine(self) -> DataFrame:
        """Return the unresolved quarantined rows.

        Adds ``failure_reason``, its structured counts in ``failed_rules``, ``_quarantined_from_branch``,
        and ``source_rows``, the number of delivered rows that a repaired row represents.
        """
        quarantined_df = self._read(
            ((branch, BranchPart.QUARANTINE) for branch in self.open_quarantines()),
            "source_rows long",
            "failed_rules array<struct<label: string, rows: long>>",
        )
        metadata_columns = {
            "source_rows": coalesce("source_rows", lit(1)),
            "failure_reason": failure_reason(),
        }
        return quarantined_df.withColumns(metadata_columns).withColumnRenamed(
            BRANCH_COLUMN, QUARANTINED_FROM
        )

    def rejected_lines(self) -> DataFrame:
        """Return the lines that could not be parsed into the table's columns, with their file and branch."""
        parts = ((branch, BranchPart.REJECTED) for branch in self.branches.values())
        return self._read(parts, "file_name string", "rejected_line string").select(
            BRANCH_COLUMN, "file_name", "rejected_line"
        )

    def line_fates(self, names: Sequence[str]) -> DataFrame:
        """Return one row per file line ingested by audited branches, with its :class:`BranchPart` in ``fate``."""
        dfs_by_part = {
            part.value: self._read(
                ((branch, part) for branch in self._named(names)),
                *FILE_METADATA_COLUMNS,
            )
            for part in (BranchPart.SKIPPED, BranchPart.REJECTED, BranchPart.QUARANTINE)
        }
        lines_df = union_tagged(
            "fate",
            dfs_by_part
            | {BranchPart.VALID.value: self.passed(names, *FILE_METADATA_COLUMNS)},
        )
        return lines_df.filter("landed_as IS NOT NULL")

    def outcomes(self) -> DataFrame:
        """Return each branch's state and row counts, as recorded in the manifest."""
        records = [
            {"table_name": self.name, **branch.outcome()}
            for branch in self.branches.values()
        ]
        return create_small_df(self.spark, records, OUTCOME_COLUMNS)

    def _named(self, names: Iterable[str]) -> list[Branch]:
        return [self.branches[name] for name in names]

    def _audit_of(self, branches: list[Branch]) -> Audit:
        staged_df = self._read(
            ((branch, BranchPart.STAGED) for branch in branches),
            "source_rows long",
            *FILE_METADATA_COLUMNS,
        )
        prior_deliveries = {
            branch.name: self.staged(*prior_names)
            for branch in branches
            if (
                prior_names := [
                    name
                    for name, other in self.branches.items()
                    if branch.follows(other)
                ]
            )
        }
        if not prior_deliveries:
            return Audit(staged_df, self.suite, [BRANCH_COLUMN])
        join_keys = [BRANCH_COLUMN, self.suite.id_column]
        existing_ids = (
            union_tagged("_later", prior_deliveries)
            .select(col("_later").alias(BRANCH_COLUMN), self.suite.id_column)
            .distinct()
        )
        flagged_df = broadcast_or_salted_join(
            staged_df,
            existing_ids.withColumn("_is_taken", lit(True)),
            join_keys,
            "left",
        )
        return Audit(
            flagged_df, self.suite, [BRANCH_COLUMN], id_is_taken=isnotnull("_is_taken")
        )

    def _tally(self, branches: list[Branch], findings_df: DataFrame) -> dict[str, Row]:
        """Return each branch's row counts and the size of its duplicate-id findings. Collects one row per branch.

        ``findings_df`` includes the audit totals, which avoids rescanning the staged rows to count them.
        """
        rejected_counts = self._read(
            (branch, BranchPart.REJECTED) for branch in branches
        ).selectExpr(BRANCH_COLUMN, "1 AS rejected")
        is_total = col("is_total")
        row_count = col("row_count")
        audit_counts = findings_df.select(
            BRANCH_COLUMN,
            when(is_total, row_count).alias("rows"),
            when(~is_total, row_count).alias("invalid"),
            when(
                ~is_total & (row_count > 1),
                estimate_row_bytes(*findings_df.drop("is_total").columns),
            ).alias("shared_bytes"),
        )
        counts = audit_counts.unionByName(rejected_counts, True).fillna(0)
        by_branch = counts.groupBy(
            extract_branch_name(BRANCH_COLUMN).alias(BRANCH_COLUMN)
        )
        totals = by_branch.agg(
            *[F.sum(name).alias(name) for name in counts.columns[1:]]
        )
        return {row[BRANCH_COLUMN]: row for row in totals.collect()}

    @staticmethod
    def _counted(branch: Branch, stats: Row | None) -> Branch:
        total, invalid, rejected = (
            (stats.rows, stats.invalid, stats.rejected) if stats else (0, 0, 0)
        )
        return replace(
            branch,
            state=BranchState.AUDITED,
            valid_rows=total - invalid,
            invalid_rows=invalid,
            rejected_lines=rejected,
        )

    def _write_parts(self, df: DataFrame, part: Column) -> dict[str, dict[str, str]]:
        """Write rows in one pass, partitioned by branch and part, and return each branch's new folders."""
        folders: dict[str, dict[str, str]] = {}
        for (part_name, branch_name), folder in self._manifest.write_folders(
            df, [part, extract_branch_name(BRANCH_COLUMN)]
        ).items():
            folders.setdefault(branch_name, {})[part_name] = folder
        return folders

    def _read(
        self, parts: Iterable[tuple[Branch, BranchPart]], *extra_columns: str
    ) -> DataFrame:
        extra_schema = StructType.fromDDL(
            ", ".join([f"{BRANCH_COLUMN} string", *extra_columns])
        )
        extra_fields = [
            field for field in extra_schema if field.name not in self.schema.names
        ]
        folders = [
            branch.folders[part] for branch, part in parts if part in branch.folders
        ]
        return self._manifest.read_folders(
            folders, StructType([*self.schema, *extra_fields])
        )

    def _commit(self, updated_branches: Iterable[Branch]) -> None:
        branches = self.branches | {branch.name: branch for branch in updated_branches}
        if branches != self.branches:
            self._manifest.commit(
                branches=[asdict(branches[name]) for name in sorted(branches)]
            )
            self.branches = branches
