"""Iterative outlier removal (sigma clipping) for any number of groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    stddev_pop,
)

from vialtrace.operators.joins import find_hot_keys, salted_join
from vialtrace.operators.unions import union_all
from vialtrace.runtime import materialize

# Bounds are inclusive. This relative tolerance stops floating-point error from dropping a value exactly on a bound.
TIE_MARGIN = 1e-12


def trimmed_moments(
    df: DataFrame, keys: Sequence[str], value_column: str, num_stddevs: float
) -> DataFrame:
    """Drop values more than ``num_stddevs`` standard deviations from their group's mean, until convergence.

    A group's retained values always form an interval, so each iteration needs only two bounds per group
    and one aggregation over the values. Converged groups are excluded from later iterations.

    Returns:
        The non-null keys, ``total``, ``dropped``, ``passes`` (iterations that dropped a value), and the
        ``mean`` and population ``stddev`` of the retained values.
    """
    values = materialize(
        df.filter(isnotnull(value_column)).select(
            *keys, col(value_column).alias("value")
        )
    )
    max_deviation = col("stddev") * num_stddevs * (1 + TIE_MARGIN)

    def compute_stats(retained: DataFrame, iteration: int) -> DataFrame:
        moments = retained.groupBy(*keys).agg(
            (F.max("total") if iteration else count("*")).alias("total"),
            count("*").alias("kept"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("stddev"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
        # Bounds never widen, so a dropped value is never included again.
        bounds = {
            "low": greatest("least", col("mean") - max_deviation),
            "high": least("most", col("mean") + max_deviation),
            "passes": lit(iteration),
        }
        has_converged = expr("least = most OR (low = least AND high = most)")
        return materialize(
            moments.withColumns(bounds).withColumn("settled", has_converged)
        )

    history = [compute_stats(values, 0)]
    hot_keys = find_hot_keys(values, keys)
    while not (unconverged := history[-1].filter("NOT settled")).isEmpty():
        with_bounds = salted_join(
            values,
            unconverged.select(*keys, "total", "low", "high"),
            keys,
            hot=hot_keys,
        )
        history.append(
            compute_stats(
                with_bounds.filter("value BETWEEN low AND high"), len(history)
            )
        )
    converged = union_all(history).filter("settled")
    return converged.select(
        *keys, "total", expr("total - kept AS dropped"), "passes", "mean", "stddev"
    )
