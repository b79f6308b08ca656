"""Report the quarantine backlog and evaluate quarantine decisions against labelled defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, isnotnull, size, when

from vialtrace.feeds import Feed
from vialtrace.operators.scoring import confusion_matrix


def _group_findings_by_id(feed: Feed, delivered: DataFrame) -> GroupedData:
    """Group the audit findings by non-null id. Each group has one row per batch that contains the id."""
    findings_df = feed.audit(delivered).findings()
    return findings_df.filter(isnotnull(feed.id_column)).groupBy(
        col(feed.id_column).alias("record_id")
    )


def quarantine_backlog(feed: Feed, delivered: DataFrame) -> DataFrame:
    """Return each id that was ever quarantined, with the number of days it has been or was unresolved.

    Its ``state`` is ``resolved`` if a later batch published it, ``stale`` if only an older version
    is published, and ``missing`` if no version is published.
    """
    history_df = _group_findings_by_id(feed, delivered).agg(
        expr("sum(row_count) FILTER (WHERE NOT is_valid) AS quarantined_rows"),
        expr("min(batch_date) FILTER (WHERE NOT is_valid) AS first_quarantined"),
        expr("max(batch_date) FILTER (WHERE NOT is_valid) AS last_quarantined"),
        expr("collect_list(batch_date) FILTER (WHERE is_valid) AS published_on"),
    )
    latest_batch_date = delivered.agg(F.max("batch_date")).scalar()
    return (
        history_df.filter("quarantined_rows > 0")
        .withColumn(
            "resolved_on",
            expr("array_min(filter(published_on, day -> day > last_quarantined))"),
        )
        .withColumns(
            {
                "state": when(isnotnull("resolved_on"), "resolved")
                .when(size("published_on") > 0, "stale")
                .otherwise("missing"),
                "days_open": datediff(
                    coalesce("resolved_on", latest_batch_date), "last_quarantined"
                ),
            }
        )
        .drop("published_on")
    )


def quarantine_score(
    feed: Feed, delivered: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Score the audit as a defect detector. A record is flagged if any of its rows is quarantined in any batch."""
    predictions_df = _group_findings_by_id(feed, delivered).agg(
        (~F.min("is_valid")).alias("caught")
    )
    cases_df = predictions_df.join(
        labels_df.withColumnRenamed(feed.id_column, "record_id"), "record_id"
    )
    return confusion_matrix(cases_df, col("caught"), col("data_defect")).drop(
        "unjudged_positives"
    )
