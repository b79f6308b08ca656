"""Connected components by iterative graph contraction.

In each iteration, every node is assigned to its leader, the node with the lowest random rank within two
hops, and nodes that share a leader are merged. A path of any length converges in a logarithmic number of
iterations. See Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from vialtrace.operators.joins import find_hot_keys, salted_join
from vialtrace.runtime import materialize


def _relabel(
    df: DataFrame,
    column: str,
    leader_map: DataFrame,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its leader. Nodes without a leader are left unchanged."""
    joined = salted_join(
        df, leader_map.toDF(column, "_leader"), [column], "left", hot_keys
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_graph(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Return the node-to-leader mapping and the contracted edges. Ranks are hashes, so retries are deterministic."""
    neighbors = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, leader)")
    hot_keys = find_hot_keys(neighbors, ["leader"])
    min_rank_node = min_by(
        "leader", struct(xxhash64("leader", lit(iteration)), "leader")
    ).alias("leader")
    one_hop_map = neighbors.groupBy("node").agg(min_rank_node)
    leader_map = materialize(
        _relabel(neighbors, "leader", one_hop_map, hot_keys)
        .groupBy("node")
        .agg(min_rank_node)
    )
    relabelled = _relabel(
        _relabel(edges, "a", leader_map, hot_keys), "b", leader_map, hot_keys
    )
    return leader_map, materialize(_deduplicate_edges(relabelled))


def with_component(
    df: DataFrame, src_column: str, dst_column: str, output_column: str
) -> DataFrame:
    """Add a connected component ID, treating each row as an edge between ``src_column`` and ``dst_column``.

    The ID is one of the component's nodes. ``df`` is evaluated more than once.
    """
    edges = materialize(
        _deduplicate_edges(
            df.select(col(src_column).alias("a"), col(dst_column).alias("b"))
        )
    )
    leader_maps: list[DataFrame] = []
    while not edges.isEmpty():
        leader_map, edges = _contract_graph(edges, len(leader_maps))
        leader_maps.append(leader_map)

    labelled = df.withColumn(output_column, col(src_column))
    if not leader_maps:
        return labelled
    # Compose the mappings in reverse order, so the small ones are joined first and the input only once.
    component_map = leader_maps.pop()
    while leader_maps:
        component_map = _relabel(leader_maps.pop(), "leader", component_map)
    return _relabel(labelled, output_column, component_map)
