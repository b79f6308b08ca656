"""Exact quantiles of groups too large for one task.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module first builds
a histogram to find the bins that contain the target positions, then sorts only the values in those bins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, struct, when

from vialtrace.operators.joins import find_hot_keys, salted_join
from vialtrace.operators.series import Series


def _covers_position(position: Column) -> Column:
    """Check whether a bin or value covers the zero-based ``position`` in its group's sort order."""
    return (col("_before") <= position) & (position < col("_before") + col("_rows"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Compute each group's quantiles of ``value_column``, interpolated linearly at position ``q * (n - 1)``.

    Evaluates ``df`` more than once. Null keys form their own groups, and null values are ignored.

    Args:
        quantiles: Mapping of output column name to quantile.
        bin_width: Affects performance only. A bin's distinct values are sorted in a single task, so
            choose a width that limits them to a few million.
    """
    binned = df.filter(isnotnull(value_column)).select(
        struct(*keys).alias("_group"),
        floor(col(value_column) / bin_width).alias("_bin"),
        value_column,
    )
    positions = {
        name: (col("_size") - 1) * quantile for name, quantile in quantiles.items()
    }
    row_count = count("*").alias("_rows")

    histogram = Series.of(
        binned.groupBy("_group", "_bin").agg(row_count), ["_group"], ["_bin"]
    )
    group_sizes = histogram.rows.groupBy("_group").agg(F.sum("_rows").alias("_size"))
    cumulative_counts = histogram.running_sum("_through", col("_rows")).rows
    target_bins = (
        salted_join(
            cumulative_counts,
            group_sizes,
            ["_group"],
            hot=find_hot_keys(histogram.rows, ["_group"]),
        )
        .withColumn("_before", col("_through") - col("_rows"))
        .filter(
            reduce(
                or_,
                (
                    _covers_position(floor(pos)) | _covers_position(ceil(pos))
                    for pos in positions.values()
                ),
            )
        )
        .drop("_rows", "_through")
    )
    bin_window = Window.partitionBy("_group", "_bin").orderBy(value_column)
    ranked_values = (
        salted_join(binned, target_bins, ["_group", "_bin"])
        .groupBy("_group", "_bin", "_size", "_before", value_column)
        .agg(row_count)
        .withColumn(
            "_before", col("_before") + F.sum("_rows").over(bin_window) - col("_rows")
        )
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(_covers_position(round_fn(position)), col(value_column)))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    quantile_columns = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return (
        ranked_values.groupBy("_group")
        .agg(*quantile_columns)
        .select("_group.*", *quantiles)
    )
