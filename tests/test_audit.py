"""Tests for expectation suites and audits on user-defined tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.records import NAN, values
from vialtrace.feeds import FEEDS
from vialtrace.operators import joins
from vialtrace.operators.audit import Audit
from vialtrace.operators.expectations import (
    Between,
    InSet,
    NotNull,
    PairGreater,
    Suite,
    Unique,
)
from vialtrace.plans.quality.custom_suites import split_table
from vialtrace.runtime import create_small_df

HAS_CODE = NotNull("code")
UNIQUE_ID = Unique("id")
SMALL = Between("amount", maximum=10)


def table(spark, *rows):
    records = [dict(zip(("id", "code", "amount", "batch"), row)) for row in rows]
    return create_small_df(
        spark, records, "id long, code string, amount double, batch string"
    )


def reason(*rules) -> str:
    return "; ".join(rule.label for rule in rules)


@pytest.mark.parametrize(
    "rule, failing_ids",
    [
        (NotNull("code"), [4]),
        (Unique("code"), [1, 5]),
        (InSet("code", ["a"]), [2, 3]),
        (InSet("code", []), [1, 2, 3, 5]),
        (Between("amount", 1, 2), [3, 5]),
        (Between("amount", minimum=2), [1, 5]),
        (Between("amount", maximum=1), [2, 3, 5]),
        (PairGreater("id", "amount"), [1, 2, 5]),
    ],
    ids=repr,
)
def test_rule_flags_expected_rows(spark, rule, failing_ids):
    df = table(
        spark,
        (1, "a", 1.0),
        (2, "A", 2.0),
        (3, "", 2.5),
        (4, None, None),
        (5, "a", NAN),
    )
    audit = Audit(df, Suite("id", [rule]))
    assert values(audit.invalid_rows(), "id", "failure_reason") == [
        (record_id, rule.label) for record_id in failing_ids
    ]
    assert_same_rows(audit.valid_rows(), df.filter(~col("id").isin(failing_ids)))


def test_between_accepts_date_bounds(spark):
    df = create_small_df(
        spark, [{"id": n, "day": date(2025, 1, n)} for n in (1, 2)], "id long, day date"
    )
    audit = Audit(df, Suite("id", [Between("day", minimum=date(2025, 1, 2))]))
    assert values(audit.valid_rows(), "id") == [2]


def test_rejects_unbounded_between_and_empty_suite():
    with pytest.raises(ValueError):
        Between("amount")
    with pytest.raises(ValueError):
        Suite("id", [])


def test_feed_suites_have_28_rules():
    assert [len(feed.suite.rules) for feed in FEEDS] == [9, 12, 7]


def test_failure_reason_lists_each_rule_once_per_failing_row_in_rule_order(spark):
    df = table(spark, (1, "a", 99.0), (1, None, 99.0), (1, "a", 1.0))
    audit = Audit(df, Suite("id", [HAS_CODE, UNIQUE_ID, SMALL]))
    expected = reason(HAS_CODE, UNIQUE_ID, UNIQUE_ID, UNIQUE_ID, SMALL, SMALL)
    assert values(audit.invalid_rows(), "failure_reason") == [expected] * 3
    failure_counts = {HAS_CODE.label: 1, UNIQUE_ID.label: 3, SMALL.label: 2}
    assert values(audit.failed_ids(), "*") == [
        ("1", 3, *rule_count) for rule_count in sorted(failure_counts.items())
    ]


def test_failed_ids_aggregates_heavily_duplicated_id_into_one_row(spark):
    audit = Audit(
        spark.range(1_000_000).selectExpr("7 AS id"), Suite("id", [UNIQUE_ID])
    )
    assert values(audit.failed_ids(), "*") == [
        ("7", 1_000_000, UNIQUE_ID.label, 1_000_000)
    ]


def test_failing_row_invalidates_all_rows_with_same_id_without_unique_rule(spark):
    df = table(spark, (1, "a", 1.0), (1, "b", 99.0), (2, "c", 1.0), (2, "d", 1.0))
    audit = Audit(df, Suite("id", [SMALL]))
    assert values(audit.valid_rows(), "code") == ["c", "d"]
    assert values(audit.invalid_rows(), "code", "failure_reason") == [
        ("a", SMALL.label),
        ("b", SMALL.label),
    ]


def test_null_ids_are_invalid_but_not_counted_as_duplicates_or_failed_ids(spark):
    df = table(spark, (None, "a", 99.0), (None, "a", 1.0), (1, "a", 1.0))
    audit = Audit(df, Suite("id", [UNIQUE_ID, SMALL]))
    assert values(audit.invalid_rows(), "failure_reason") == ["id is null"] * 2
    assert values(audit.report(), "rule_no", "failed_rows") == [(1, 0), (2, 1)]
    summary_rows = values(
        audit.summary(),
        "success",
        "failed_ids",
        "valid_rows",
        "invalid_rows",
        "decision",
    )
    assert summary_rows == [(False, 0, 1, 2, "publish_subset")]


def test_batches_are_audited_independently(spark):
    df = table(
        spark, (1, "a", 1.0, "first"), (1, "a", 1.0, "second"), (1, "b", 1.0, "second")
    )
    audit = Audit(df, Suite("id", [UNIQUE_ID, Unique("code")]), ["batch"])
    assert values(audit.valid_rows(), "batch") == ["first"]
    summary_rows = values(
        audit.summary(),
        "batch",
        "expectation_pass_count",
        "expectation_fail_count",
        "decision",
    )
    assert summary_rows == [("first", 2, 0, "fast_forward"), ("second", 1, 1, "reject")]


def test_split_table_stores_valid_and_invalid_rows_separately(spark, warehouse):
    df = table(spark, (1, "a", 1.0), (2, None, 99.0), (None, "a", 1.0))
    split = split_table(warehouse, "checked", df, Suite("id", [HAS_CODE, SMALL]))
    assert_same_rows(split.valid, df.filter("id = 1"))
    assert values(split.invalid, "id", "failure_reason") == [
        (2, reason(HAS_CODE, SMALL)),
        (None, "id is null"),
    ]
    assert values(split.failed_ids, "record_id", "row_count") == [("2", 1)]


def test_empty_table_passes_all_rules(spark):
    summary_df = Audit(table(spark), Suite("id", [UNIQUE_ID, SMALL])).summary()
    assert values(summary_df, "success", "total_rows", "expectation_pass_count") == [
        (True, 0, 2)
    ]


@pytest.mark.parametrize(
    "fraction, max_ids", [(0.0, 10), (0.01, 10_000), (1.0, 1), (1.0, 10_000)]
)
def test_hot_key_sampling_does_not_change_result(spark, monkeypatch, fraction, max_ids):
    monkeypatch.setattr(joins, "PROBE_FRACTION", fraction)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_ids)
    df = spark.range(9_000).selectExpr(
        "CASE WHEN id < 3000 THEN 0 WHEN id < 6000 THEN id DIV 2 ELSE id END AS id"
    )
    assert values(Audit(df, Suite("id", [UNIQUE_ID])).valid_rows(), "id") == list(
        range(6_000, 9_000)
    )
