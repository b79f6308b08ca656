"""Skew-resistant window operations on ordered series, where one key may hold most of the rows.

A window partitioned by key would send a hot key to a single task. Instead, rows are range-partitioned
by (key, order) into slices of roughly equal size. Each slice is processed independently, and only a
summary of its boundaries is shared with the key's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    zeroifnull,
)

from vialtrace.runtime import checkpoint

Aggregate = Callable[[Column | str], Column]


def _with_range_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_slice``, which is non-decreasing in each key's order.

    Spark fixes the range bounds before the shuffle, so a retried task assigns a row to the same slice.
    Re-evaluating the plan may choose different bounds: use the result once, or checkpoint it.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )


def _cumulative_window(window: WindowSpec, include_current: bool = True) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )


def find_state_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    state: str,
    measures: Mapping[str, tuple[Aggregate, str]],
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same non-null ``state`` (gaps and islands).

    Args:
        order: Columns that define a total order within each key.
        measures: Mapping of output column name to ``(F.min, F.max or F.sum, input column)``.

    Returns:
        The keys, the state, the measures, ``length``, and ``run_order``, which increases with each run.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    partial_runs = (
        _with_range_slice(df, keys, order)
        .withColumns(
            {
                "_changed": col(state) != lag(state).over(slice_window),
                "_ends_slice": lead(state).over(slice_window).isNull(),
            }
        )
        .withColumn(
            "_piece", count_if("_changed").over(_cumulative_window(slice_window))
        )
        .groupBy(*keys, "_slice", "_piece", state)
        .agg(
            count("*").alias("length"),
            F.max("_ends_slice").alias("_ends_slice"),
            *[
                aggregate(column).alias(name)
                for name, (aggregate, column) in measures.items()
            ],
        )
    )

    # Only a slice's first and last runs can cross its boundaries. They are merged in one window partition per
    # key (_lane = -1), at most two rows per slice. Interior runs are complete and stay partitioned by slice.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("run_order")
    is_continuation = (col("_piece") == 0) & col(state).eqNullSafe(
        lag(state).over(merge_window)
    )
    return (
        partial_runs.withColumns(
            {
                "_lane": expr("IF(_piece = 0 OR _ends_slice, -1, _slice)"),
                "run_order": expr("shiftleft(CAST(_slice AS long), 40) + _piece"),
            }
        )
        .withColumn("_opens", ~is_continuation)
        .withColumn("_run", count_if("_opens").over(_cumulative_window(merge_window)))
        .groupBy(*keys, "_lane", "_run", state)
        .agg(
            F.min("run_order").alias("run_order"),
            F.sum("length").alias("length"),
            *[aggregate(name).alias(name) for name, (aggregate, _) in measures.items()],
        )
        .drop("_lane", "_run")
    )


@dataclass(frozen=True)
class Series:
    """A range-partitioned DataFrame that supports running sums and maxima per key. Keys must be non-null."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Series:
        """Range-partition ``df`` and checkpoint it, since each running aggregate reads it twice."""
        return cls(checkpoint(_with_range_slice(df, keys, order)), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows, including any running aggregates added so far."""
        return self.sliced.drop("_slice")

    def stored(self) -> Series:
        """Checkpoint the running aggregates added so far, so that later ones don't recompute them."""
        return replace(self, sliced=checkpoint(self.sliced))

    def running_sum(self, name: str, value: Column) -> Series:
        """Add the running sum of ``value`` per key, including the current row."""
        return self._running(
            name, value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), True
        )

    def running_max(
        self, name: str, value: Column, include_current: bool = True
    ) -> Series:
        """Add the running maximum of ``value`` per key, ignoring nulls."""
        return self._running(name, value, F.max, greatest, include_current)

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Aggregate,
        combine: Callable[[Column, Column], Column],
        include_current: bool,
    ) -> Series:
        slice_key = [*self.keys, "_slice"]
        prior_slices_window = _cumulative_window(
            Window.partitionBy(*self.keys).orderBy("_slice"), include_current=False
        )
        # Only a slice's first key can start in an earlier slice, so the broadcast holds at most one
        # carry-over row per shuffle partition.
        carry_over = (
            self.sliced.groupBy(*slice_key)
            .agg(aggregate(value).alias("_total"))
            .select(
                *slice_key,
                aggregate("_total").over(prior_slices_window).alias("_carried"),
            )
            .filter("_carried IS NOT NULL")
        )
        slice_window = _cumulative_window(
            Window.partitionBy(*slice_key).orderBy(*self.order), include_current
        )
        result = self.sliced.join(broadcast(carry_over), slice_key, "left").select(
            *self.sliced.columns,
            combine(col("_carried"), aggregate(value).over(slice_window)).alias(name),
        )
        return replace(self, sliced=result)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each key's rows from 1, like ``row_number``, without sending a hot key to a single task."""
    return Series.of(df, keys, order).running_sum(name, lit(1)).rows
