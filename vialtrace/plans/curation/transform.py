"""Scheduled transform job: incrementally update silver and gold from published bronze batches.

Each table commits its progress atomically with its data, so a rerun after either a
successful run or a crash processes only the outstanding work.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from vialtrace.anomalies import DETECTORS, Detector
from vialtrace.feeds import Feed
from vialtrace.operators.unions import union_tagged
from vialtrace.plans.loading.ingest import ingest_feed
from vialtrace.runtime import run_concurrently
from vialtrace.settings import Settings
from vialtrace.sources.landing import LandingZone
from vialtrace.sources.storage import Storage
from vialtrace.warehouse.branches import BranchState
from vialtrace.warehouse.current import CurrentTable
from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.table import Table


def update_silver(warehouse: Warehouse, feed: Feed) -> CurrentTable:
    """Merge batches published since the last run into silver, and retract withdrawn batches."""
    bronze = warehouse.bronze(feed)
    silver = warehouse.silver(feed)
    published = set(bronze.names_in(BranchState.PUBLISHED))
    withdrawn = sorted(silver.merged - published)
    unmerged = sorted(published - silver.merged)
    if withdrawn:
        remaining_df = feed.enrich(bronze.passed(sorted(silver.merged & published)))
        silver.retract(bronze.passed(withdrawn), withdrawn, remaining_df)
    silver.merge(feed.enrich(bronze.passed(unmerged)), unmerged)
    return silver


def update_gold(warehouse: Warehouse, detector: Detector, settings: Settings) -> Table:
    """Run the detector on silver partitions changed since the last run, or on all if its setting changed."""
    silver = warehouse.silver(detector.feed)
    gold = warehouse.gold(detector.name, partition_by="batch_date")
    setting_value = str(getattr(settings, detector.setting))
    if gold.marks.get("setting") == setting_value:
        stale_partitions = silver.partitions_changed_since(
            silver.at_version(gold.marks["silver_version"])
        )
    else:
        stale_partitions = sorted({*silver.partitions, *gold.partitions})
    if stale_partitions or not gold.exists:
        verdicts_df = detector.judge(silver.read(stale_partitions), settings).drop(
            "temperature_log"
        )
        gold.replace(
            stale_partitions,
            verdicts_df,
            setting=setting_value,
            silver_version=silver.version,
        )
    return gold


def _refresh_gold(
    warehouse: Warehouse, detector: Detector, settings: Settings
) -> DataFrame:
    update_silver(warehouse, detector.feed)
    return update_gold(warehouse, detector, settings).read()


def transform(
    spark: SparkSession, warehouse_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Update the three silver and three gold tables, and return the summary from :func:`count_verdicts`."""
    Storage(spark, warehouse_dir).require_root()
    warehouse, settings = Warehouse(spark, warehouse_dir), settings or Settings()
    verdict_dfs = run_concurrently(
        spark, lambda detector: _refresh_gold(warehouse, detector, settings), DETECTORS
    )
    return count_verdicts(dict(zip(DETECTORS, verdict_dfs)))


def ingest_and_transform(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    settings: Settings | None = None,
    history: Mapping[Feed, DataFrame] | None = None,
) -> DataFrame:
    """Ingest and transform the CSV files, then write and return the table of all anomalies.

    ``history`` holds typed rows of earlier batches that the warehouse may not have published yet.
    """
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    settings = settings or Settings()

    def run_pipeline(detector: Detector) -> DataFrame:
        ingest_feed(
            landing, warehouse, detector.feed, (history or {}).get(detector.feed)
        )
        return _refresh_gold(warehouse, detector, settings)

    verdicts_by_detector = dict(
        zip(DETECTORS, run_concurrently(spark, run_pipeline, DETECTORS))
    )
    return warehouse.store(
        "anomalies",
        union_verdicts(verdicts_by_detector).filter("is_anomaly").drop("is_anomaly"),
    )


def union_verdicts(verdicts_by_detector: Mapping[Detector, DataFrame]) -> DataFrame:
    """Union the verdicts of multiple detectors into a common schema."""
    return union_tagged(
        "detector",
        {
            detector.name: df.select(
                col(detector.feed.id_column).alias("record_id"),
                "trial_id",
                "batch_date",
                col(detector.verdict_column).alias("verdict"),
                col(detector.magnitude_column).alias("magnitude"),
                detector.is_anomaly().alias("is_anomaly"),
            )
            for detector, df in verdicts_by_detector.items()
        },
    )


def count_verdicts(verdicts_by_detector: Mapping[Detector, DataFrame]) -> DataFrame:
    """Return each verdict's record count and share per detector and trial. Null verdicts count as ``unknown``."""
    counts_df = (
        union_verdicts(verdicts_by_detector)
        .groupBy(
            "detector", "trial_id", coalesce("verdict", lit("unknown")).alias("verdict")
        )
        .agg(count("*").alias("records"))
    )
    trial_total = F.sum("records").over(Window.partitionBy("detector", "trial_id"))
    return counts_df.withColumn("share", col("records") / trial_total)
