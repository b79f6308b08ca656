"""Byte-balanced sharding with Karmarkar-Karp differencing, keeping each group of rows in one shard.

Each group starts as a partial partition with one non-empty subset. The two partial partitions with the largest
spread are merged repeatedly, pairing the heaviest subsets of one with the lightest of the other, until one remains.
See Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982).

To avoid processing all groups in one task, they are hashed into bundles that are balanced in parallel. Groups far
above the mean size are assigned first by the same method, and each bundle then starts from its proportional share
of the resulting shard loads.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from vialtrace.llm.tasks import prepare_session
from vialtrace.operators.joins import find_hot_keys, salted_join
from vialtrace.runtime import materialize

# Together, these two constants cap a bundled group at 1/8 of the bundle's average load per shard.
BUNDLE_GROUPS_PER_SHARD = 256
HEAVY_GROUP_FACTOR = 32
ROWS_PER_RUN = 1_000_000


def assign_shards(
    df: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    size_column: str = "size",
    group_column: str = "group",
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's consecutive zero-based position in pseudorandom order within it.

    All rows in a group go to the same shard, regardless of group size. Every column passes through two shuffles, so
    if only the assignment is needed, drop the text column and group by :func:`text_group_key`.

    Null group keys form a single group, and null or negative sizes count as zero. Ties are broken by hashes of the
    group and the id, so the result is independent of input order; duplicate rows each get their own slot.
    Existing ``shard`` and ``slot`` columns are overwritten, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    # Hash collisions are harmless: the colliding groups just share a shard.
    keyed_df = materialize(
        df.select(
            xxhash64(group_column).alias("group"),
            greatest(col(size_column).cast("long"), lit(0)).alias("size"),
            xxhash64(id_column).alias("turn"),
            struct("*").alias("row"),
        )
    )
    groups_df = materialize(keyed_df.groupBy("group").agg(F.sum("size").alias("size")))
    assigned_df = salted_join(
        keyed_df,
        _assign_group_shards(groups_df, num_shards).drop("size"),
        ["group"],
        hot=find_hot_keys(keyed_df, ["group"]),
    )
    slotted_df = _with_slot(materialize(assigned_df))
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return slotted_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), "shard", "slot"
    )


def text_group_key(text_column: str = "text") -> Column:
    """Return a group key that co-locates identical texts. Null is treated as an empty string."""
    return xxhash64(coalesce(text_column, lit("")))


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def difference(sizes: Sequence[int], initial_loads: Sequence[float]) -> list[int]:
    """Return each item's shard using Karmarkar-Karp differencing, starting from the shards' initial loads.

    A partial partition is a heap of its non-empty subsets, each stored as ``(load, representative item)``. The initial
    loads form one more partial partition. Its items have the highest indices, so they become the final representatives.
    """
    num_items = len(sizes)
    num_shards = len(initial_loads)

    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple:
        min_load = subsets[0][0] if len(subsets) == num_shards else 0
        return min_load - max(subsets)[0], subsets[0][1], subsets

    initial_subsets = sorted(
        (load, num_items + shard) for shard, load in enumerate(initial_loads)
    )
    spread_heap = [
        make_heap_entry(initial_subsets),
        *(make_heap_entry([(size, item)]) for item, size in enumerate(sizes)),
    ]
    heapq.heapify(spread_heap)
    parent = list(range(num_items + num_shards))
    while len(spread_heap) > 1:
        smaller, larger = sorted(
            (heapq.heappop(spread_heap)[-1] for _ in range(2)), key=len
        )
        smaller.sort(reverse=True)
        num_empty = num_shards - len(larger)
        subsets = smaller[:num_empty]
        for load, item in smaller[num_empty:]:
            min_load, other_item = heapq.heappop(larger)
            parent[min(item, other_item)] = max(item, other_item)
            subsets.append((load + min_load, max(item, other_item)))
        for subset in subsets:
            heapq.heappush(larger, subset)
        heapq.heappush(spread_heap, make_heap_entry(larger))

    for item in reversed(range(num_items)):
        parent[item] = parent[parent[item]]
    return [item - num_items for item in parent[:num_items]]


def _assign_group_shards(groups_df: DataFrame, num_shards: int) -> DataFrame:
    """Assign each group a shard. At most one in ``HEAVY_GROUP_FACTOR`` groups is heavy, so the recursion is shallow."""
    num_groups, total_bytes = groups_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    num_bundles = max(1, math.ceil(num_groups / (BUNDLE_GROUPS_PER_SHARD * num_shards)))
    if num_bundles == 1:
        return _balance_bundles(groups_df, 1, [0.0] * num_shards)
    is_heavy = col("size") > HEAVY_GROUP_FACTOR * total_bytes / num_groups
    heavy_df = materialize(_assign_group_shards(groups_df.filter(is_heavy), num_shards))
    heavy_loads = dict(heavy_df.groupBy("shard").sum("size").collect())
    light_bytes = max(1, total_bytes - sum(heavy_loads.values()))
    loads_per_byte = [
        heavy_loads.get(shard, 0) / light_bytes for shard in range(num_shards)
    ]
    return heavy_df.union(
        _balance_bundles(groups_df.filter(~is_heavy), num_bundles, loads_per_byte)
    )


def _balance_bundles(
    groups_df: DataFrame, num_bundles: int, loads_per_byte: list[float]
) -> DataFrame:
    def balance_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.select(["group", "size"]).sort_by("group")
        sizes = bundle["size"].to_pylist()
        total_bytes = sum(sizes)
        shard_ids = difference(sizes, [load * total_bytes for load in loads_per_byte])
        return bundle.append_column("shard", pa.array(shard_ids, pa.int32()))

    prepare_session(groups_df.sparkSession)
    groups_by_bundle = groups_df.withColumn(
        "bundle", pmod("group", lit(num_bundles))
    ).groupBy("bundle")
    return groups_by_bundle.applyInArrow(
        balance_bundle, "group long, size long, shard int"
    )


def _with_slot(df: DataFrame) -> DataFrame:
    """Number each shard's rows in bounded-size runs so that no single task has to process a whole shard or group."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_runs = max(num_partitions, math.ceil(df.count() / ROWS_PER_RUN))
    df = df.withColumn("run", pmod("turn", lit(num_runs)))
    first_slot = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    run_offsets_df = (
        df.groupBy("shard", "run")
        .count()
        .select("shard", "run", first_slot.alias("first_slot"))
    )
    index_in_run = (
        row_number().over(
            Window.partitionBy("shard", "run").orderBy("turn", "group", "size")
        )
        - 1
    )
    return df.join(run_offsets_df, ["shard", "run"]).withColumn(
        "slot", col("first_slot") + index_in_run
    )
