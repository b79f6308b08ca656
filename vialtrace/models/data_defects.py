"""Classify records with incorrect or missing values, including defects that the audit misses.

Audit results are only some of the features: a duplicate row is often harmless, while a dose date that
is a year off, a stuck logger or a shipment to an unknown site passes every rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, zeroifnull

from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, SITES, Feed
from vialtrace.models import linear
from vialtrace.operators.joins import salted_join
from vialtrace.operators.unions import union_tagged
from vialtrace.plans.temperature.logs import with_stuck_spells
from vialtrace.runtime import run_concurrently
from vialtrace.warehouse.layout import Warehouse

# Row-level defect indicators that no audit rule covers.
DEFECT_INDICATORS = {
    SITES: {
        "lacks_count": "enrollment_actual IS NULL OR enrollment_target IS NULL",
        "odd_country": "country != trim(country) OR country IN (lower(country), upper(country))",
    },
    SHIPMENTS: {
        "odd_range": "(min_c < max_c) IS NOT TRUE",
        "lacks_log": "coalesce(reading_count, 0) = 0",
        "never_in_range": "array_min(temperature_log.temp_c) > max_c",
        "stuck_logger": "size(stuck_spells) > 0",
    },
    DOSING_EVENTS: {
        "months_off": "abs(datediff(actual_date, scheduled_date)) > 90",
        "in_the_future": "actual_date > batch_date",
    },
}
SITE_COLUMNS = {
    SITES: "site_id",
    SHIPMENTS: "destination_site",
    DOSING_EVENTS: "site_id",
}


def _build_defect_features(
    feed: Feed, delivered: DataFrame, known_sites: DataFrame
) -> DataFrame:
    """Return one row per id, with a binary feature per indicator that is 1 if any of the id's rows triggers it."""
    enriched = feed.enrich(
        with_stuck_spells(delivered) if feed is SHIPMENTS else delivered
    )
    audited = feed.audit(enriched).with_soundness("is_sound")
    flagged = audited.select(
        col(feed.id_column).alias("record_id"),
        col(SITE_COLUMNS[feed]).alias("site_id"),
        "trial_id",
        "batch_date",
        expr("NOT is_sound AS breaks_rule"),
        *[expr(sql).alias(name) for name, sql in DEFECT_INDICATORS[feed].items()],
    )
    flag_cols = ["breaks_rule", "unknown_site", *DEFECT_INDICATORS[feed]]
    return (
        salted_join(
            flagged.filter("record_id IS NOT NULL"),
            known_sites,
            ["site_id", "trial_id"],
            "left",
        )
        .withColumn("unknown_site", isnull("is_known"))
        .groupBy("record_id", "batch_date")
        .agg(
            count("*").alias("rows"),
            *[F.max(col(flag).cast("double")).alias(flag) for flag in flag_cols],
        )
        .groupBy("record_id")
        .agg(
            expr("double(max(rows) > 1) AS repeated"),
            expr("double(count(*) > 1) AS resent"),
            *[zeroifnull(F.max(flag)).alias(flag) for flag in flag_cols],
        )
    )


def score_records(
    warehouse: Warehouse,
    delivered: Mapping[Feed, DataFrame],
    labels: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Return the out-of-fold defect probability for each delivered id, training each feed separately."""
    known_sites = (
        delivered[SITES]
        .selectExpr("site_id", "trial_id", "true AS is_known")
        .distinct()
    )

    def score_feed(feed: Feed) -> DataFrame:
        features_df = _build_defect_features(feed, delivered[feed], known_sites)
        labels_df = labels[feed].select(
            col(feed.id_column).alias("record_id"), "data_defect"
        )
        records = features_df.join(labels_df, "record_id", "left")
        features = features_df.drop("record_id").columns
        predicted = linear.predict_out_of_fold(
            records, "record_id", features, col("data_defect"), "defect_probability"
        )
        return predicted.selectExpr(
            "record_id",
            "breaks_rule = 1 OR repeated = 1 AS was_quarantined",
            "defect_probability",
            "data_defect",
        )

    feed_scores = run_concurrently(warehouse.spark, score_feed, delivered)
    scored = union_tagged(
        "feed", {feed.name: df for feed, df in zip(delivered, feed_scores)}
    )
    scorers = {"model": col("defect_probability"), "audit": col("was_quarantined")}
    linear.report(
        warehouse,
        "data_defect",
        linear.compare_scores(scored, "data_defect", scorers, by=["feed"]),
    )
    return scored.drop("data_defect")
