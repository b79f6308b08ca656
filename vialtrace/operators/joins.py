"""Skew-resistant joins for when one key accounts for a large fraction of the left side.

Spark's built-in skew handling uses compressed partition sizes. Duplicate rows compress about 100x,
so it misses the skewed keys that matter here. These joins detect hot keys by row count instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from vialtrace.runtime import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
HASH_TABLE_BYTES_PER_ROW = 64

# Fraction of rows sampled to detect hot keys. Sampling affects partition balance, never results.
PROBE_FRACTION = 0.01
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 2_000


def sample_frequent_keys(
    rows: DataFrame, keys: Sequence[str], min_sightings: int
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` of the most frequent keys in a sample of ``rows``."""
    key_counts = (
        rows.select(*keys)
        .sample(PROBE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_seen"))
    )
    frequent_keys = key_counts.filter(col("_seen") >= min_sightings)
    return frequent_keys.orderBy(desc("_seen")).limit(MAX_HOT_KEYS).drop("_seen")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys with too many rows for one task. Triggers a Spark job over the key columns."""
    hashes = rows.select(xxhash64(*keys).alias("hash"))
    return [
        row.hash
        for row in sample_frequent_keys(
            hashes, ["hash"], int(HOT_KEY_ROWS * PROBE_FRACTION)
        ).collect()
    ]


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys. ``other`` should have few rows per key.

    Rows with a hot key are salted by their input partition ID, and the matching rows in ``other`` are
    replicated for every salt value. All other keys are shuffled as usual.

    Args:
        hot: The result of :func:`find_hot_keys`, if it is already known or can be computed from a
            DataFrame that is cheaper to evaluate than ``rows``.
        where: An additional join condition.
    """
    if any(dict(rows.dtypes)[name] != dict(other.dtypes)[name] for name in on):
        raise TypeError(
            f"The keys {on} need the same types on both sides, or their hashes would differ"
        )
    hot = find_hot_keys(rows, on) if hot is None else hot
    output_columns = [
        *rows.columns,
        *(name for name in other.columns if name not in on),
    ]
    join_keys = list(on)
    if hot:
        num_salts = when(xxhash64(*on).isin(*hot), _shuffle_partitions(rows)).otherwise(
            1
        )
        rows = rows.withColumn("_salt", spark_partition_id() % num_salts)
        other = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        join_keys.append("_salt")
    other = other.withColumnsRenamed({name: f"_other_{name}" for name in join_keys})
    conditions = [col(name) == col(f"_other_{name}") for name in join_keys]
    return rows.join(
        other, conditions if where is None else [*conditions, where], how
    ).select(*output_columns)


def broadcast_or_salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    other_bytes: int | None = None,
) -> DataFrame:
    """Broadcast ``other`` if it is small, to avoid shuffling ``rows``. Otherwise use :func:`salted_join`.

    Measuring ``other`` costs an extra job, which pays off for wide ``rows``: Spark only learns the size after
    shuffling both sides. Callers that already have the sum of :func:`estimate_row_bytes` can pass ``other_bytes``.
    """
    if other_bytes is None:
        other, other_bytes = _materialize_and_measure(other)
    if other_bytes <= BROADCAST_LIMIT_BYTES:
        return salted_join(rows, broadcast(other), on, how, hot=())
    return salted_join(rows, other, on, how)


def without(rows: DataFrame, excluded: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``excluded`` (an anti join), using :func:`broadcast_or_salted_join`."""
    flagged = broadcast_or_salted_join(
        rows, excluded.select(*on, lit(True).alias("_unwanted")), on, "left"
    )
    return flagged.filter("_unwanted IS NULL").drop("_unwanted")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input that has no hot keys, and add a broadcast hint if it is small enough."""
    df, size_bytes = _materialize_and_measure(df)
    return broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df


def estimate_row_bytes(*columns: str) -> Column:
    """Return a conservative estimate of the memory per row needed to broadcast ``columns``."""
    return octet_length(to_json(struct(*columns))) + HASH_TABLE_BYTES_PER_ROW


def _materialize_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed = checkpoint(df)
    return (
        checkpointed,
        checkpointed.agg(F.sum(estimate_row_bytes(*checkpointed.columns))).first()[0]
        or 0,
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
