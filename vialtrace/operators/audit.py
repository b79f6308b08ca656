"""Validate rows against an expectation suite, for one or more batches at a time.

Validity is determined per record, not per row: if one row of an id fails, all rows with that id in the
batch are invalid. A row with a null id is always invalid.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    flatten,
    get,
    grouping,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from vialtrace.operators.expectations import Expectation, NotNull, Suite, Unique
from vialtrace.operators.joins import (
    sample_frequent_keys,
    salted_join,
    broadcast_or_salted_join,
    without,
)

REASON_SEPARATOR = "; "


def failure_reason(failed_rules: Column | str = "failed_rules") -> Column:
    """Format an array of ``(label, rows)`` as a string, repeating each label once per failing row, in rule order.

    The string grows with an id's row count, so tables and shuffles use the array instead.
    """
    labels = transform(
        failed_rules, lambda rule: array_repeat(rule["label"], rule["rows"].cast("int"))
    )
    return array_join(flatten(labels), REASON_SEPARATOR)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one row."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


class Audit:
    """The results of validating rows against a suite, exposed as DataFrames.

    Failing ids are never collected to the driver, and an id with millions of duplicates is never sent to one task.

    Args:
        rows: The DataFrame to validate.
        suite: The id column and validation rules.
        batch_columns: Non-null columns that identify a batch. If empty, all rows form a single batch.
        id_is_taken: Flags rows whose id also occurs in the same batch outside ``rows``, and so isn't unique.
    """

    def __init__(
        self,
        rows: DataFrame,
        suite: Suite,
        batch_columns: Sequence[str] = (),
        id_is_taken: Column | bool = False,
    ) -> None:
        self.rows = rows
        self.suite = suite
        self.batch_columns = list(batch_columns)
        self.record_key = [*batch_columns, suite.id_column]
        self._unique_id = Unique(suite.id_column)
        self._id_is_taken = lit(id_is_taken)
        self._has_id = isnotnull(suite.id_column)

    @cached_property
    def _prepared(self) -> DataFrame:
        """The input rows with the derived columns and duplicate markers that the rules need."""
        prepared = self.suite.with_derived(self.rows)
        for rule in self.suite.rules:
            if (
                isinstance(rule, Unique)
                and rule != self._unique_id
                and rule.marker not in prepared.columns
            ):
                join_keys = [*self.batch_columns, rule.column]
                duplicate_keys = find_duplicate_keys(prepared, join_keys).withColumn(
                    rule.marker, lit(True)
                )
                prepared = salted_join(prepared, duplicate_keys, join_keys, "left")
        return prepared

    @cached_property
    def _row_failures(self) -> list[Column]:
        """The row-level failure condition for each rule. Duplicate ids within ``rows`` are not detected here."""
        return [
            self._id_is_taken if rule == self._unique_id else rule.fails()
            for rule in self.suite.rules
        ]

    @cached_property
    def _row_is_sound(self) -> Column:
        return self._has_id & ~coalesce(reduce(or_, self._row_failures), lit(False))

    def _failed_rules(self, failure_counts: Column | str) -> Column:
        """Convert per-rule failure counts to ``(label, rows)`` structs, omitting rules with no failures."""
        labelled_counts = zip_with(
            lit(self.suite.labels),
            failure_counts,
            lambda label, count: struct(label.alias("label"), count.alias("rows")),
        )
        return F.filter(labelled_counts, lambda rule: rule["rows"] > 0)

    def findings(self, with_totals: bool = False) -> DataFrame:
        """Return the validation results, one row per batch and id, including the null id.

        Columns include ``row_count``, ``failures`` (the id's failing row count for each rule) and ``is_valid``.

        ``with_totals`` also computes each batch's total ``row_count`` in the same pass. It is returned in an extra
        row, which is flagged ``is_total`` and is never valid because its id is null.
        """
        row_count = F.count("*")

        def count_failures(rule: Expectation, is_failure: Column) -> Column:
            if rule == self._unique_id:
                return when(self._has_id & (row_count > 1), row_count).otherwise(
                    count_if(self._id_is_taken)
                )
            # Each counter takes aggregation buffer space per record, so derive this one from the grouping key.
            if rule == NotNull(self.suite.id_column):
                return when(self._has_id, 0).otherwise(row_count)
            return count_if(is_failure)

        failure_counts = map(count_failures, self.suite.rules, self._row_failures)
        aggregates = [
            row_count.alias("row_count"),
            array(*failure_counts).alias("failures"),
        ]
        if with_totals:
            grouped = self._prepared.groupingSets(
                [self.record_key, self.batch_columns], *self.record_key
            )
            aggregates.append((grouping(self.suite.id_column) == 1).alias("is_total"))
        else:
            grouped = self._prepared.groupBy(*self.record_key)
        return grouped.agg(*aggregates).withColumn(
            "is_valid", self._has_id & (array_max("failures") == 0)
        )

    def sound_rows(self) -> DataFrame:
        """Return the rows that pass all row-level checks. Another row with the same id may still invalidate them."""
        return self._prepared.filter(self._row_is_sound).select(*self.rows.columns)

    def with_soundness(self, output_col: str) -> DataFrame:
        """Return all rows, with a boolean column that flags those in :meth:`sound_rows`."""
        return self._prepared.select(
            *self.rows.columns, self._row_is_sound.alias(output_col)
        )

    def shared_failures(self, findings: DataFrame) -> DataFrame:
        """Filter ``findings`` to invalid ids with multiple rows, whose failures can't be determined from one row."""
        return findings.filter(
            self._has_id & expr("row_count > 1 AND NOT is_valid")
        ).select(*self.record_key, col("failures").alias("_shared_failures"))

    def valid_rows(self, in_place: bool = False) -> DataFrame:
        """Return the rows that are valid to publish, unchanged.

        If ids must be unique, this takes one shuffle by id, and downstream steps keyed on id reuse the partitioning.
        With ``in_place``, duplicate ids are detected from the keys alone, to avoid shuffling wide rows.
        """
        if in_place or self._unique_id not in self.suite.rules:
            return without(
                self.sound_rows(),
                self.shared_failures(self.findings()),
                self.record_key,
            )
        record_window = Window.partitionBy(self.suite.id_column)
        if self.batch_columns:
            record_window = record_window.orderBy(*self.batch_columns).rangeBetween(
                0, 0
            )
        # An id seen twice in the sample is certainly a duplicate, so drop it before the shuffle to avoid
        # skew. The window counts the rows of all other ids exactly.
        hot_keys = sample_frequent_keys(self.rows, self.record_key, min_sightings=2)
        return (
            self.with_soundness("_is_sound")
            .filter(self._has_id)
            .join(broadcast(hot_keys), self.record_key, "left_anti")
            .withColumn("_rows", F.count("*").over(record_window))
            .filter("_is_sound AND _rows = 1")
            .select(*self.rows.columns)
        )

    def judged_rows(
        self, shared_failures: DataFrame | None = None, size_bytes: int | None = None
    ) -> DataFrame:
        """Return all rows with a ``failed_rules`` column, which is null for valid rows. See :func:`failure_reason`.

        Callers that have already computed :meth:`shared_failures` can pass in the result and its ``size_bytes``.
        """
        if shared_failures is None:
            shared_failures = self.shared_failures(self.findings())
        record_failures = col("_shared_failures")
        row_failures = array(*self._row_failures).cast("array<long>")
        null_id_failure = struct(
            lit(f"{self.suite.id_column} is null").alias("label"),
            lit(1).cast("long").alias("rows"),
        )
        failed_rules = when(~self._has_id, array(null_id_failure)).when(
            record_failures.isNotNull() | ~self._row_is_sound,
            self._failed_rules(coalesce(record_failures, row_failures)),
        )
        joined = broadcast_or_salted_join(
            self._prepared, shared_failures, self.record_key, "left", size_bytes
        )
        return joined.select(*self.rows.columns, failed_rules.alias("failed_rules"))

    def invalid_rows(self) -> DataFrame:
        """Return the rows to quarantine, with their ``failure_reason``."""
        invalid = self.judged_rows().filter("failed_rules IS NOT NULL")
        return invalid.select(
            *self.rows.columns, failure_reason().alias("failure_reason")
        )

    def failed_ids(self) -> DataFrame:
        """Return one row per batch, non-null id and failed rule, with the id's total and failing row counts."""
        return (
            self.findings()
            .filter(self._has_id & ~col("is_valid"))
            .select(
                *self.batch_columns,
                col(self.suite.id_column).cast("string").alias("record_id"),
                "row_count",
                inline(self._failed_rules("failures")).alias(
                    "expectation", "failed_rows"
                ),
            )
        )

    def _batch_totals(self) -> DataFrame:
        """Aggregate the findings by batch."""
        rule_totals_sql = ", ".join(
            f"coalesce(sum(failures[{i}]), 0)" for i in range(len(self.suite.rules))
        )
        return (
            self.findings()
            .groupBy(*self.batch_columns)
            .agg(
                expr("coalesce(sum(row_count), 0) AS total_rows"),
                expr(
                    "coalesce(sum(row_count) FILTER (WHERE is_valid), 0) AS valid_rows"
                ),
                count_if(self._has_id & ~col("is_valid")).alias("failed_ids"),
                expr(f"array({rule_totals_sql}) AS failures"),
            )
        )

    def report(self) -> DataFrame:
        """Return one row per batch and rule, with the number of rows that directly fail the rule."""
        rule_totals = self._batch_totals().select(
            *self.batch_columns,
            "total_rows",
            posexplode("failures").alias("_rule", "failed_rows"),
        )
        return rule_totals.select(
            *self.batch_columns,
            expr("_rule + 1 AS rule_no"),
            get(lit(self.suite.labels), "_rule").alias("expectation"),
            "total_rows",
            "failed_rows",
            expr("failed_rows = 0 AS success"),
        )

    def summary(self) -> DataFrame:
        """Return one row per batch with rule pass/fail counts, valid/invalid row counts and the publish decision."""
        return self._batch_totals().selectExpr(
            *[f"`{name}`" for name in self.batch_columns],
            "total_rows",
            "size(failures) - size(array_remove(failures, 0L)) AS expectation_pass_count",
            "size(array_remove(failures, 0L)) AS expectation_fail_count",
            "array_max(failures) = 0 AS success",
            "failed_ids",
            "valid_rows",
            "total_rows - valid_rows AS invalid_rows",
            """CASE valid_rows WHEN total_rows THEN 'fast_forward' WHEN 0 THEN 'reject'
               ELSE 'publish_subset' END AS decision""",
        )
