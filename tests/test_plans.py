"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.comparing import assert_same_rows
from vialtrace import runtime
from vialtrace.anomalies import COLD_CHAIN
from vialtrace.catalog import discover_queries
from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS
from vialtrace.operators import joins
from vialtrace.operators.audit import Audit
from vialtrace.operators.expectations import Suite, Unique
from vialtrace.plans.temperature import logs
from vialtrace.runtime import configured
from vialtrace.study import Study


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def study(spark, data_root) -> Study:
    return Study(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle (Exchange node) in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "approx_temperature_quantiles",
        "breach_threshold_sweep",
        "cold_chain_runs",
        "column_profile",
        "detection_score",
        "log_integrity",
        "stuck_sensors",
        "thermal_exposure",
        "tracker_cold_chain",
        "validation_summary",
    ],
)
def test_plan_avoids_log_shuffles_python_udfs_and_cross_joins(study, plan_of, name):
    plan = plan_of(discover_queries()[name](study.spark, study.data_dir))
    assert get_shuffle_columns(plan)
    assert not any(
        "temperature_log" in columns for columns in get_shuffle_columns(plan)
    )
    assert not re.search("EvalPython|Cartesian|NestedLoop", plan)


def test_logs_are_written_to_silver_without_shuffle(study, written_plans):
    discover_queries()["silver_shipments"](study.spark, study.data_dir)
    (plan,) = written_plans
    assert "temperature_log" in plan and not any(
        "temperature_log" in columns for columns in get_shuffle_columns(plan)
    )


def test_log_is_evaluated_once_for_all_verdict_columns(study, plan_of):
    assert (
        plan_of(study.verdicts(COLD_CHAIN).filter("is_breach")).count("array_remove(")
        == 1
    )


def test_runs_of_stored_log_are_computed_once(study, plan_of):
    runs_df = logs.list_runs(
        logs.with_runs(SHIPMENTS.enrich(study.delivered(SHIPMENTS)))
    )
    assert plan_of(runs_df).count("array_remove(") == 1


def test_audit_prunes_log_timestamps_from_scan(study, plan_of):
    plan = plan_of(SHIPMENTS.audit(study.delivered(SHIPMENTS)).summary())
    assert "temperature_log:array<struct<temp_c:double>>" in plan


def test_audit_and_current_row_selection_share_one_shuffle(study, plan_of):
    shuffles = get_shuffle_columns(plan_of(study.current(DOSING_EVENTS)))
    assert sum("patient_id" in columns for columns in shuffles) == 1


def test_worst_breaches_applies_partial_top_k_before_shuffle(study, plan_of):
    plan = plan_of(
        discover_queries()["worst_breaches_per_trial"](study.spark, study.data_dir)
    )
    assert "row_number(), 5, Partial" in plan


def test_audit_excludes_hot_key_duplicates_from_shuffle(spark, plan_of):
    skewed_df = spark.range(30_000).selectExpr("IF(id < 29500, -1, id) AS id")
    valid_df = Audit(skewed_df, Suite("id", [Unique("id")])).valid_rows()
    assert len(valid_df.collect()) == 500
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_of(valid_df)
    )
    assert max(map(float, shuffle_row_counts)) == 500


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        f"IF(id % 10 = 0, id, {hot_key}) AS key"
    )
    lookup_df = spark.range(0, 30_000).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*").alias("rows"), F.max("doubled")
        )
        assert max(row.rows for row in partition_stats_df.collect()) < 30_000


@pytest.mark.parametrize("limit_bytes, is_broadcast", [(10_000, True), (1_000, False)])
def test_join_side_is_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, limit_bytes, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit_bytes)
    unmatched_df = joins.without(spark.range(100), spark.range(60), ["id"])
    assert ("BroadcastHashJoin" in plan_of(unmatched_df)) == is_broadcast
    assert unmatched_df.count() == 40


def test_scratch_path_is_under_configured_directory(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda conf, key, default=None: "hdfs://shared/scratch/",
    )
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: "hdfs://shared/scratch/session"
    )
    assert runtime.new_scratch_path(spark, "test").startswith(
        "hdfs://shared/scratch/test-"
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(spark, "test")
