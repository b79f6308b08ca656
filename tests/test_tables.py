"""Tests for warehouse tables: atomic writes and batch upserts."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.records import APR, FEB, JAN, MAR, make_df, site, values
from vialtrace.feeds import SITES
from vialtrace.plans.curation.merging import merge_records
from vialtrace.runtime import configured
from vialtrace.warehouse.manifest import ConcurrentWriteError
from vialtrace.warehouse.table import Table


def numbers(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id", "IF(id < 2, 'a/b c', '50%') AS kind"
    )


def test_reads_are_snapshot_isolated(spark, warehouse):
    before_df = warehouse.store("numbers", numbers(spark, 0, 2))
    after_df = warehouse.store("numbers", numbers(spark, 5, 7))
    assert (values(before_df, "id"), values(after_df, "id")) == ([0, 1], [5, 6])
    assert values(warehouse.gold("numbers").at_version(1).read(), "id") == [0, 1]


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    table = warehouse.gold("numbers", partition_by="kind")
    table.append(numbers(spark, 0, 4), source="first")
    table.replace(["50%"], numbers(spark, 8, 9))
    assert values(table.read(), "id") == [0, 1, 8]
    assert values(table.read(["a/b c"]), "id") == [0, 1]
    assert table.partitions_changed_since(table.at_version(1)) == ["50%"]
    assert warehouse.gold("numbers").marks == {"source": "first"}


@pytest.mark.parametrize("partition_by", ["kind", None])
def test_replace_files_preserves_other_files_in_same_directory(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path / "data" / "a table 5%"), partition_by)
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        table.append(numbers(spark, 0, 5))
    files = table.files_holding(spark.range(1, 3))
    assert values(table.read_files(files), "id") == [1, 2]
    table.replace_files(files, numbers(spark, 8, 9))
    assert values(table.read(), "id") == [0, 3, 4, 8]
    table.replace_files(table.files_holding(spark.range(4)), numbers(spark, 9, 10))
    assert values(table.read(), "id") == [4, 8, 9] and len(table.partitions) == 1
    assert values(table.at_version(1).read(), "id") == [0, 1, 2, 3, 4]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.store("numbers", numbers(spark, 0, 2))
    with pytest.raises(PySparkException):
        warehouse.store(
            "numbers", numbers(spark, 0, 9).filter("assert_true(id < 8) IS NULL")
        )
    assert values(warehouse.gold("numbers").read(), "id") == [0, 1]


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    stale_writer = warehouse.gold("numbers")
    current_writer = warehouse.gold("numbers")
    current_writer.append(numbers(spark, 0, 1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(numbers(spark, 1, 2))
    assert values(warehouse.gold("numbers").read(), "id") == [0]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.store("numbers", numbers(spark, 0, 2))
    with pytest.raises(ValueError):
        warehouse.gold("numbers").append(spark.range(2))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.gold("numbers").read()


SITE_REPORTS = [
    site(site_id="quiet", batch_date=JAN, enrollment_actual=1),
    site(site_id="busy", batch_date=JAN, enrollment_actual=1),
    site(site_id="busy", batch_date=FEB, enrollment_actual=2),
    site(site_id="busy", batch_date=MAR, enrollment_actual=None),
    site(site_id="quiet", batch_date=MAR, enrollment_actual=-1),
]


def _merge(warehouse, reports):
    merge_records(
        warehouse.silver(SITES), SITES, make_df(warehouse.spark, SITES.schema, reports)
    )


@pytest.mark.parametrize(
    "offers", [[(JAN,), (FEB,), (MAR,)], [(MAR,), (JAN, MAR), (FEB,), (JAN, FEB)]]
)
def test_merge_is_order_independent_and_idempotent(warehouse, offers):
    for batch_dates in offers:
        _merge(
            warehouse,
            [report for report in SITE_REPORTS if report["batch_date"] in batch_dates],
        )
    columns = (
        "site_id",
        "batch_date",
        "enrollment_actual",
        "versions",
        "first_batch_date",
    )
    assert values(warehouse.silver(SITES).read(), *columns) == [
        ("busy", MAR, None, 3, JAN),
        ("quiet", JAN, 1, 1, JAN),
    ]


def test_merge_warns_when_skipping_rows_of_already_merged_batch(warehouse, caplog):
    _merge(warehouse, SITE_REPORTS[:1])
    _merge(warehouse, SITE_REPORTS[1:2])
    assert f"['batch-{JAN}'] are ignored" in caplog.text


def test_merge_rewrites_only_partitions_with_matching_keys(warehouse):
    _merge(warehouse, SITE_REPORTS)
    table_before = warehouse.silver(SITES)
    _merge(warehouse, [site(site_id="busy", batch_date=APR)])
    assert warehouse.silver(SITES).partitions_changed_since(table_before) == [
        str(MAR),
        str(APR),
    ]


def test_merge_rewrites_only_files_with_matching_keys(spark, warehouse):
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        _merge(
            warehouse, [site(site_id=site_id, batch_date=JAN) for site_id in "abcdef"]
        )
    files_before = set(warehouse.silver(SITES).read().inputFiles())
    _merge(warehouse, [site(site_id="a", batch_date=FEB)])
    merged_df = warehouse.silver(SITES).read()
    assert (
        len(files_before) >= 3
        and len(files_before.difference(merged_df.inputFiles())) == 1
    )
    assert values(merged_df, "site_id", "batch_date", "versions") == [
        ("a", FEB, 2),
        *((site_id, JAN, 1) for site_id in "bcdef"),
    ]
