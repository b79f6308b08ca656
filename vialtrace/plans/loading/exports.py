"""Export feeds as CSV extracts in the landing zone layout, and their labels as JSON sidecar files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vialtrace.feeds import FEEDS, Feed
from vialtrace.operators.unions import union_tagged
from vialtrace.runtime import configured, run_concurrently
from vialtrace.sources.csv_format import read_csv, write_csv
from vialtrace.sources.landing import LandingZone
from vialtrace.sources.sidecars import read_sidecar, sidecar_folder, write_sidecar

# Concurrent writers let a task keep one file open per batch and avoid sorting its rows by batch as text, which is
# about ten times their Parquet size. Once a task reaches this many batches, it falls back to sorting the rest.
MAX_OPEN_FILES = 100


def export_feeds(
    spark: SparkSession, feeds: Mapping[Feed, DataFrame], folder: str
) -> None:
    """Write each feed as CSV, partitioned by ``batch_date``. An existing export is never overwritten."""
    target = LandingZone(spark, folder)
    # The concurrent writes share one session, so the config must stay set until all of them finish.
    with configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    ):
        run_concurrently(
            spark,
            lambda feed: write_csv(feeds[feed], target.folder(feed), ["batch_date"]),
            feeds,
        )


def read_exported_feed(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Read a feed written by :func:`export_feeds`. Values round-trip, except that empty strings become null."""
    return read_csv(spark, LandingZone(spark, folder).folder(feed), feed.schema)


def export_labels(
    spark: SparkSession, labels: Mapping[Feed, DataFrame], folder: str
) -> None:
    """Write each feed's labels under ``ground_truth``, which ingestion does not scan."""

    def write_labels(feed: Feed) -> None:
        write_sidecar(labels[feed], feed.id_column, sidecar_folder(folder, feed.name))

    run_concurrently(spark, write_labels, labels)


def read_exported_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read all labels written by :func:`export_labels`, with one row per feed, ID and flag."""
    sidecar_dfs = {
        feed.name: read_sidecar(spark, sidecar_folder(folder, feed.name))
        for feed in FEEDS
    }
    return union_tagged("feed", sidecar_dfs)
