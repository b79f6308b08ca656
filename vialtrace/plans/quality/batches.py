"""Batch-level metrics that catch anomalous batches even when every row passes the audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    ln,
    map_from_entries,
    min_by,
    percentile,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructField, TimestampType

from vialtrace.feeds import Feed
from vialtrace.functions.arrays import array_sum
from vialtrace.operators.audit import find_duplicate_keys
from vialtrace.operators.joins import broadcast_or_salted_join

# Schedule offsets beyond this many days are clamped to the outermost bins of the drift histogram.
DRIFT_LIMIT_DAYS = 10
# Additive smoothing: added to every bin so that empty bins have a nonzero proportion.
DRIFT_PSEUDOCOUNT = 0.5

LATE_AFTER_DAYS = 31


def _to_generic_value(field: StructField) -> Column:
    """Wrap a column's value in a struct whose schema is the same for every data type."""
    value = col(field.name)
    length = lit(None).cast("int")
    is_array = isinstance(field.dataType, ArrayType)
    if is_array:
        value, length = when(value.isNotNull(), ""), array_size(value)
    elif isinstance(field.dataType, StringType):
        length = F.length(value)
    elif isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    return struct(
        lit(field.name).alias("column_name"),
        lit(is_array).alias("is_array"),
        value.cast("string").alias("value"),
        length.alias("length"),
    )


def column_profile(delivered: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and maximum length per column and batch, in one scan.

    Array columns get no distinct count, so their contents are never shuffled.
    """
    column_values = array(
        *[
            _to_generic_value(field)
            for field in delivered.schema
            if field.name != "batch_date"
        ]
    )
    return (
        delivered.select("batch_date", inline(column_values))
        .groupBy("batch_date", "column_name", "is_array", "value")
        .agg(count("*").alias("rows"), F.max("length").alias("length"))
        .groupBy("batch_date", "column_name")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(IF(value IS NULL, rows, 0)) AS null_count"),
            expr("IF(max(is_array), NULL, count(value)) AS distinct_count"),
            expr("max(length) AS max_length"),
        )
    )


def batch_changes(feed: Feed, delivered: DataFrame) -> DataFrame:
    """Count each batch's published rows that are new, changed or unchanged from the id's previous version."""
    df = delivered
    content = struct(*feed.record_schema.names)
    if feed.is_wide:
        # Only ids that appear more than once need their content compared.
        duplicate_keys_df = find_duplicate_keys(delivered, [feed.id_column]).withColumn(
            "resent", lit(True)
        )
        df = broadcast_or_salted_join(
            delivered, duplicate_keys_df, [feed.id_column], "left"
        )
        content = when(col("resent"), content)
    previous_content = lag("content").over(
        Window.partitionBy(feed.id_column).orderBy("batch_date")
    )
    return (
        feed.audit(df.withColumn("content", content))
        .valid_rows()
        .withColumn("previous", previous_content)
        .selectExpr(
            "batch_date", "previous IS NULL AS is_new", "previous = content AS is_same"
        )
        .unionByName(delivered.select("batch_date"), allowMissingColumns=True)
        .groupBy("batch_date")
        .agg(
            expr("count_if(is_new) AS new_rows"),
            expr("count_if(NOT is_same) AS changed_rows"),
            expr("count_if(is_same) AS unchanged_rows"),
        )
    )


def batch_drift(published_doses_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each batch's days off schedule against all earlier batches.

    As a rule of thumb, a PSI above 0.25 indicates that the distribution has shifted.
    """
    min_bin = lit(-DRIFT_LIMIT_DAYS)
    max_bin = lit(DRIFT_LIMIT_DAYS)
    offset_days = greatest(
        min_bin, least(datediff("actual_date", "scheduled_date"), max_bin)
    )
    baseline_window = (
        Window.partitionBy("bin")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histograms_df = (
        published_doses_df.groupBy("batch_date", offset_days.alias("bin"))
        .count()
        .groupBy("batch_date")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("filled"))
        .select(
            "batch_date", "filled", explode(sequence(min_bin, max_bin)).alias("bin")
        )
        .withColumn("batch", zeroifnull(try_element_at("filled", "bin")))
        .withColumn("baseline", zeroifnull(F.sum("batch").over(baseline_window)))
        .groupBy("batch_date")
        .agg(
            F.sum("batch").alias("batch_rows"),
            F.sum("baseline").alias("baseline_rows"),
            sort_array(collect_list(struct("bin", "batch", "baseline"))).alias("bins"),
        )
    )

    def compute_psi_term(bin_counts: Column) -> Column:
        total_pseudocount = size("bins") * DRIFT_PSEUDOCOUNT
        batch_share = (bin_counts["batch"] + DRIFT_PSEUDOCOUNT) / (
            col("batch_rows") + total_pseudocount
        )
        baseline_share = (bin_counts["baseline"] + DRIFT_PSEUDOCOUNT) / (
            col("baseline_rows") + total_pseudocount
        )
        return (batch_share - baseline_share) * ln(batch_share / baseline_share)

    psi = when(col("baseline_rows") > 0, array_sum(col("bins"), compute_psi_term))
    return histograms_df.select(
        "batch_date", "batch_rows", "baseline_rows", psi.alias("stability_index")
    )


def publication_lag(
    published_df: DataFrame, id_column: str, event_date: Column
) -> DataFrame:
    """Summarize the lag in days between a record's event and its first publication, by event month."""
    first_published_df = published_df.groupBy(id_column).agg(
        F.min("batch_date").alias("published_on"),
        min_by(event_date, "batch_date").alias("event_day"),
    )
    # Pre-aggregate so the exact median runs over one row per lag in days, which is bounded by the date range.
    histogram_df = first_published_df.groupBy(
        trunc("event_day", "month").alias("event_month"),
        datediff("published_on", "event_day").alias("lag"),
    ).count()
    return histogram_df.groupBy("event_month").agg(
        F.sum("count").alias("records"),
        F.sum(when(col("lag") > LATE_AFTER_DAYS, col("count")).otherwise(0)).alias(
            "late_records"
        ),
        percentile("lag", 0.5, col("count")).alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )
