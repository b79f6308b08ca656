"""Connected components over edges that are generated within tasks, without materializing the edge list.

Each task reduces its edges to *stars*: one ``(node, root)`` row for every connected node, including the roots.
Stars from different tasks that share a node belong to the same component. Each iteration therefore groups by
node, unions that node's roots, and emits new stars over the roots only, until no edges remain.

A task emits at most one row per node regardless of component size, which avoids hot keys. Roots are chosen by
a hash that is reseeded on every iteration, so even a path graph shrinks by about a third each time.
"""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set

from vialtrace.llm.tasks import Batches, map_batches, lengths_to_offsets
from vialtrace.operators.joins import HASH_TABLE_BYTES_PER_ROW, broadcast_or_salted_join
from vialtrace.runtime import materialize

STAR_SCHEMA = "node long, root long"
BATCHES_PER_CHUNK = 50
MAPPING_BYTES_PER_ROW = 16 + HASH_TABLE_BYTES_PER_ROW


class UnionFind:
    """Union-find over an array of nodes, addressed by index. The array may contain duplicate nodes."""

    def __init__(self, nodes: np.ndarray, seed: int = 0) -> None:
        _, unique_indices, self._slots = np.unique(
            _splitmix64(nodes, seed), return_index=True, return_inverse=True
        )
        self._nodes = nodes[unique_indices]
        self._parent = np.arange(len(unique_indices))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes at each pair of ``left`` and ``right`` indices."""
        left = self._slots[left]
        right = self._slots[right]
        while (is_disjoint := self._parent[left] != self._parent[right]).any():
            left = self._parent[left[is_disjoint]]
            right = self._parent[right[is_disjoint]]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                self._parent, grandparent := self._parent[self._parent]
            ):
                self._parent = grandparent

    def roots(self) -> np.ndarray:
        """Return the root of the node at each index."""
        return self._nodes[self._parent[self._slots]]

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes in non-singleton components, and their roots."""
        is_connected = np.bincount(self._parent)[self._parent] > 1
        return self._nodes[is_connected], self._nodes[self._parent[is_connected]]


def with_component_id(nodes_df: DataFrame, stars_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    Args:
        nodes_df: One row per ``node``, with its ``first_id``. This DataFrame is scanned twice.
        stars_df: ``(node, root)`` rows, including a ``(root, root)`` row for every root.
    """
    roots_df, row_count = _resolve_roots(stars_df)
    joined_df = broadcast_or_salted_join(
        nodes_df, roots_df, ["node"], "left", row_count * MAPPING_BYTES_PER_ROW
    )
    component_ids_df = (
        joined_df.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    labeled_df = broadcast_or_salted_join(
        joined_df.withColumn("root", coalesce("root", "node")),
        component_ids_df,
        ["root"],
        "left",
    )
    return labeled_df.select(
        *nodes_df.columns, coalesce("component_id", "first_id").alias("component_id")
    )


def _resolve_roots(stars_df: DataFrame) -> tuple[DataFrame, int]:
    """Map each connected node to its component's single root. Returns the mapping and its row count."""
    mappings: list[tuple[DataFrame, int]] = []
    unresolved = True
    while unresolved:
        grouped_df = stars_df.groupBy("node").agg(collect_set("root").alias("roots"))
        contracted_df = materialize(
            map_batches(
                grouped_df,
                partial(_contract_stars, seed=len(mappings) + 1),
                f"{STAR_SCHEMA}, settled boolean",
            )
        )
        resolved, unresolved = contracted_df.selectExpr(
            "count_if(settled)", "count_if(NOT settled)"
        ).first()
        mappings.append((contracted_df.filter("settled").drop("settled"), resolved))
        stars_df = contracted_df.filter("NOT settled")

    # Each iteration's nodes are the previous iteration's roots, so join in reverse, smallest mappings first.
    roots_df, row_count = mappings.pop()
    for previous_df, previous_count in reversed(mappings):
        joined_df = broadcast_or_salted_join(
            previous_df,
            roots_df.toDF("root", "onward"),
            ["root"],
            "left",
            row_count * MAPPING_BYTES_PER_ROW,
        )
        roots_df = joined_df.select("node", coalesce("onward", "root").alias("root"))
        row_count = previous_count
    return materialize(roots_df) if mappings else roots_df, row_count


def _contract_stars(batches: Batches, seed: int) -> Batches:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        nodes, roots = pa.concat_batches(chunk).columns
        union_find = UnionFind(roots.flatten().to_numpy(), seed)
        root_counts = roots.value_lengths().to_numpy()
        start_offsets = lengths_to_offsets(root_counts)[:-1]
        union_find.link(start_offsets.repeat(root_counts), np.arange(root_counts.sum()))
        yield _rows(nodes.to_numpy(), union_find.roots()[start_offsets], settled=True)
        yield _rows(*union_find.stars(), settled=False)


def _rows(nodes: np.ndarray, roots: np.ndarray, settled: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {"node": nodes, "root": roots, "settled": np.full(len(nodes), settled)}
    )


def _splitmix64(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, which is bijective and so has no collisions."""
    hashes = nodes.astype(np.uint64) + seed * 0x9E3779B97F4A7C15 % 2**64
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)
