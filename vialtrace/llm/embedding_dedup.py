"""Find near-duplicate embeddings using an inverted multi-index for candidates and exact cosine for verification.

Each distinct vector is indexed in its nearest cell (as a *resident*) and probes nearby cells (as a *visitor*). A
cell's visitors are compared with its residents in bounded-size tiles, which emit link counts and ``(node, root)``
star edges instead of all pairs. Identical vectors are deduplicated and weighted by their row count. Vectors in the
same tight ball are linked by the triangle inequality, so a large cluster of near duplicates takes linear time; they
are still compared with vectors outside the ball through the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from vialtrace.llm.components import STAR_SCHEMA, UnionFind, with_component_id
from vialtrace.llm.multi_index import BLOCK_ROWS, NO_BALL, MultiIndex
from vialtrace.llm.sampling import bounded_sample
from vialtrace.llm.tasks import make_arrow_udf, lengths_to_offsets
from vialtrace.llm.vectors import is_finite, to_matrix, normalize_rows
from vialtrace.operators.joins import broadcast_or_salted_join
from vialtrace.runtime import materialize, create_small_df

LINK_SCHEMA = f"{STAR_SCHEMA}, links long"
# Memory limits: vector components on each side of a tile, and cosine similarities held by a task at once.
TILE_COMPONENTS = 1 << 21
MAX_COSINES_PER_BLOCK = 1 << 20


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.99,
    sample_size: int = 32_768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per input row with its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a cosine similarity of at least ``threshold``, computed in double
    precision; pairs below the threshold are never linked. ``component_id`` is the smallest id in the connected
    component, and the row with that id is marked ``kept``.

    Vectors that are null, empty or all zero, or contain a null or non-finite component, have no links. Shorter
    vectors are zero-padded. Duplicate rows are all returned and link to each other, a row with a null id is
    never kept, other columns are ignored, and an empty input gives an empty result.

    Args:
        target_recall: Target recall for pairs exactly at the threshold. More similar pairs have higher recall.
        sample_size: Maximum number of vectors used to fit the codebooks. All vectors are indexed.
    """
    if not (0 < threshold < 1 and 0 < target_recall <= 1):
        raise ValueError("threshold and target_recall must lie between 0 and 1")
    rows = vectors.select(
        col(id_column).alias("id"), _valid_vector_or_null(vector_column).alias("vector")
    )
    distinct_df = rows.dropna(subset="vector").groupBy("vector")
    distinct_df = distinct_df.agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )

    links_df = _find_links(distinct_df, threshold, target_recall, sample_size)
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    # Use a 128-bit hash of the vector as the join key to avoid shuffling the vectors again.
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    ).alias("digest")
    components_df = with_component_id(
        distinct_df.select("node", "first_id", "copies", digest), links_df
    ).join(link_counts_df, "node", "left")
    results_df = components_df.select(
        "digest",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        "component_id",
    )
    component_id = coalesce("component_id", "id")
    return broadcast_or_salted_join(
        rows.select("id", digest), results_df.filter("n_links > 0"), ["digest"], "left"
    ).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).eqNullSafe(True).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    threshold: float = 0.95,
    sample_size: int = 2_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Estimate the recall of ``result`` by comparing up to ``sample_size`` rows against all rows by brute force.

    There are no false positives, so comparing counts is sufficient. Ids must be unique. Returns 1 if there are no
    true links.
    """
    rows = vectors.select(
        col(id_column).alias("id"), _valid_vector_or_null(vector_column).alias("vector")
    )
    rows = rows.dropna(subset="vector")
    link_counts_df = rows.join(
        result.select(col(id_column).alias("id"), "n_links"), "id"
    )
    sample = bounded_sample(link_counts_df, "id", sample_size).toArrow()
    dimensions = _max_dimensions(rows)
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(
        _to_unit_matrix(sample["vector"], dimensions)
    )

    def count_matches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array((block @ broadcast_queries.value.T >= threshold).sum(axis=1))
            for block in _iter_unit_blocks(arrays, dimensions)
        )

    matches_df = rows.select(
        make_arrow_udf(rows.sparkSession, count_matches, "long")("vector").alias(
            "matches"
        )
    )
    true_links = (matches_df.agg(F.sum("matches")).first()[0] or 0) - len(sample)
    return sum(sample["n_links"].to_pylist()) / true_links if true_links else 1.0


def _valid_vector_or_null(column: str) -> Column:
    vector = col(column)
    return when(
        is_finite(vector) & exists(vector, lambda component: component != 0), vector
    )


def _max_dimensions(rows: DataFrame) -> int:
    return rows.agg(F.max(size("vector"))).first()[0] or 0


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return normalize_rows(to_matrix(vectors, np.float64, dimensions))


def _iter_unit_blocks(
    arrays: Iterator[pa.Array], dimensions: int
) -> Iterator[np.ndarray]:
    for vectors in arrays:
        for start in range(0, len(vectors), BLOCK_ROWS):
            yield _to_unit_matrix(vectors[start : start + BLOCK_ROWS], dimensions)


def _find_links(
    distinct_df: DataFrame, threshold: float, target_recall: float, sample_size: int
) -> DataFrame:
    """Return star edges over the distinct vectors. Summing ``links`` per node gives its number of linked rows."""
    spark = distinct_df.sparkSession
    dimensions = _max_dimensions(distinct_df)
    if not dimensions:
        return create_small_df(spark, [], LINK_SCHEMA)
    sample = bounded_sample(
        distinct_df.select("vector"), "vector", sample_size
    ).toArrow()["vector"]
    index = MultiIndex.fit(
        _to_unit_matrix(sample, dimensions),
        distinct_df.count(),
        threshold,
        target_recall,
    )
    broadcast_index = spark.sparkContext.broadcast(index)

    def assign_cells(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_unit_blocks(arrays, dimensions):
            probe_counts, cells = broadcast_index.value.traverse(block)
            probe_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(probe_counts), cells
            )
            yield pa.StructArray.from_arrays(
                [probe_lists, pa.array(broadcast_index.value.balls(block))],
                ["cells", "ball"],
            )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, dimensions, threshold)

    assignment = make_arrow_udf(spark, assign_cells, "cells array<long>, ball long")(
        "vector"
    )
    assigned_df = materialize(
        distinct_df.withColumn("place", assignment).select(
            "node", "copies", "vector", "place.*"
        )
    )
    tiles = _assign_tiles(
        _build_cell_entries(assigned_df), TILE_COMPONENTS / dimensions
    ).groupBy("cell", "residents", "visitors")
    return materialize(
        tiles.applyInArrow(compare, LINK_SCHEMA).union(_link_ball_members(assigned_df))
    )


def _build_cell_entries(assigned_df: DataFrame) -> DataFrame:
    """Emit each vector as a resident of its nearest (home) cell and as a visitor of the cells it probes, including home.

    Each pair of cells is probed in one direction only, which halves the shuffle and avoids duplicate pairs.
    """
    home, cell = col("home"), col("cell")
    exploded_cells = posexplode(array_prepend("cells", home)).alias("stop", "cell")
    entries_df = assigned_df.withColumn("home", col("cells")[0]).select(
        "*", exploded_cells
    )
    probe_ascending = xxhash64(least(home, cell), greatest(home, cell)) > 0
    return entries_df.filter(
        (home == cell) | ((home < cell) == probe_ascending)
    ).selectExpr(
        "cell",
        "stop = 0 AS resident",
        "ball",
        "home = cell AS at_home",
        "node",
        "copies",
        "vector",
    )


def _assign_tiles(entries_df: DataFrame, rows_per_slice: float) -> DataFrame:
    """Split each cell's residents and visitors into slices, and replicate each slice for every slice of the other side.

    Each ball's members are sliced separately, and slices of the same ball are never paired.
    """
    group_keys = ["cell", "resident", "ball"]
    slice_counts_df = materialize(
        entries_df.groupBy(*group_keys).agg(
            ceil(count("*") / rows_per_slice).alias("slices")
        )
    )
    opposite_slices_df = slice_counts_df.selectExpr(
        "cell",
        "NOT resident AS resident",
        "ball AS other",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    pairings_df = slice_counts_df.join(opposite_slices_df, ["cell", "resident"]).filter(
        f"ball = {NO_BALL} OR ball != other"
    )
    other_slice = struct(col("other").alias("ball"), "slice")
    pairings_df = pairings_df.groupBy(*group_keys, "slices").agg(
        collect_list(other_slice).alias("meets")
    )

    own_slice = struct("ball", pmod(xxhash64("node"), "slices").alias("slice"))
    replicated_df = broadcast_or_salted_join(
        entries_df, pairings_df, group_keys
    ).select(*entries_df.columns, own_slice.alias("own"), explode("meets"))
    tile_keys = {
        "residents": expr("IF(resident, own, col)"),
        "visitors": expr("IF(resident, col, own)"),
    }
    return replicated_df.withColumns(tile_keys).drop("ball", "own", "col")


def _compare_tile(tile: pa.Table, dimensions: int, threshold: float) -> pa.Table:
    nodes, copies, is_resident, in_home_cell = (
        tile[name].to_numpy() for name in ("node", "copies", "resident", "at_home")
    )
    unit_vectors = _to_unit_matrix(tile["vector"], dimensions)
    visitor_rows = np.flatnonzero(~is_resident)
    resident_rows = np.flatnonzero(is_resident)
    resident_matrix = unit_vectors[resident_rows].T
    link_counts = np.zeros(len(nodes))
    union_find = UnionFind(nodes)
    for block in np.array_split(
        visitor_rows,
        len(visitor_rows) * len(resident_rows) // MAX_COSINES_PER_BLOCK + 1,
    ):
        src, dst = np.nonzero(unit_vectors[block] @ resident_matrix >= threshold)
        src, dst = block[src], resident_rows[dst]
        is_unique_pair = ~in_home_cell[src] | (nodes[src] < nodes[dst])
        src = src[is_unique_pair]
        dst = dst[is_unique_pair]
        link_counts += np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        union_find.link(src, dst)
    return pa.table(
        {
            "node": nodes,
            "root": union_find.roots(),
            "links": link_counts.astype(np.int64),
        }
    ).filter(link_counts > 0)


def _link_ball_members(assigned_df: DataFrame) -> DataFrame:
    """Link all members of each ball to each other. The broadcast is bounded by the index's ``BALL_SEEDS`` balls."""
    members_df = assigned_df.filter(col("ball") != NO_BALL)
    balls_df = members_df.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return members_df.join(broadcast(balls_df), "ball").selectExpr(
        "node", "root", "rows - copies AS links"
    )
