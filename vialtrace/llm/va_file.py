"""Exact top-k inner product search over a vector-approximation file (VA-file).

The index quantizes each dimension into equal-frequency cells and stores every vector's cells alongside the vector.
A search first scans only the cells, which give lower and upper bounds on each distance (the negated score). It then
reads exact vectors in order of their lower bound, until no remaining candidate could displace the k-th result. See
Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces" (1998).

The index consists of self-contained pages. Each task searches one tile (a stripe of pages paired with a group of
queries, both of bounded size) and returns up to k rows per query. Neither side is broadcast or collected.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from vialtrace.llm.tasks import Batches, map_batches, prepare_session
from vialtrace.llm.vectors import is_finite, to_matrix
from vialtrace.runtime import materialize

PAGE_SCHEMA = "first_id long, components long, ids binary, cells binary, lows binary, highs binary, vectors binary"
PAGE_ROWS = 2048
# Maximum number of vector components per task on each side (queries and pages).
TILE_COMPONENTS = 1 << 23
QUERY_BLOCK_COMPONENTS = 1 << 14
READ_BATCH_SIZE = 64
# The inner product of two vectors with squared norms below this limit cannot overflow int64.
MAX_SQUARED_LENGTH = 9.2e18
NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


def to_integers(vector_column: str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    vector = col(vector_column)
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame,
    bits: int = 6,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build index pages from integer vectors without a shuffle. Persist the pages, then pass them to :func:`search`.

    Rows are dropped if the id or vector is null, the vector contains a null, or its norm is large enough that a
    score could overflow. Rows are not deduplicated, other columns are ignored, and empty input produces no pages.

    Args:
        bits: Quantization bits per dimension, from 1 to 8. Affects performance only, not results.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")

    def build_pages(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), PAGE_ROWS):
                yield pa.RecordBatch.from_pylist(
                    [_build_page(batch[start : start + PAGE_ROWS].sort_by("id"), bits)]
                )

    return map_batches(
        _select_valid_vectors(vectors, id_column, vector_column),
        build_pages,
        PAGE_SCHEMA,
    )


def search(
    pages: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id, and rows with the same id as the query are excluded. If a query has fewer than
    ``k`` candidates, all are returned. Shorter vectors are zero-padded. Queries are filtered by the same rules as rows
    in :func:`build_index` and deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries_df = (
        _select_valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    queries_df = materialize(queries_df)
    num_groups = _count_tiles(queries_df, size("vector"))
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    num_stripes = max(
        _count_tiles(pages, col("components")), math.ceil(parallelism / num_groups)
    )

    def group_by_tile(
        rows: DataFrame, key: str, bucket_column: str, replica_column: str
    ):
        counts = {
            "group": lit(num_groups).cast("long"),
            "stripe": lit(num_stripes).cast("long"),
        }
        rows = rows.withColumn(
            bucket_column, pmod(xxhash64(key), counts[bucket_column])
        )
        return rows.withColumn(
            replica_column, explode(sequence(lit(0), counts[replica_column] - 1))
        ).groupBy("group", "stripe")

    def process_tile(tile_queries: pa.Table, tile_pages: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_pages, k)

    prepare_session(pages.sparkSession)
    tiles = group_by_tile(queries_df, "id", "group", "stripe").cogroup(
        group_by_tile(pages, "first_id", "stripe", "group")
    )
    candidates_df = tiles.applyInArrow(
        process_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    if not dict(df.dtypes)["vector"].endswith("int>"):
        raise TypeError(f"{vector_column} must hold integers; see to_integers")
    squared_length = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(col("id").isNotNull() & (squared_length < MAX_SQUARED_LENGTH))


def _count_tiles(rows: DataFrame, components: Column) -> int:
    return math.ceil((rows.agg(F.sum(components)).first()[0] or 1) / TILE_COMPONENTS)


def _build_page(rows: pa.RecordBatch, bits: int) -> dict:
    vectors = to_matrix(rows["vector"], np.int64)
    vectors = vectors.astype(np.min_scalar_type(-1 - np.abs(vectors).max(initial=0)))
    order = np.argsort(vectors, axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, order, axis=0)
    _, cell_starts, cell_by_rank = np.unique(
        (np.arange(len(rows)) << bits) // len(rows), True, True
    )
    cells = np.empty(vectors.shape, np.uint8)
    np.put_along_axis(cells, order, cell_by_rank[:, None], axis=0)
    arrays = {
        "ids": rows["id"].to_numpy(),
        "cells": cells,
        "lows": sorted_values[cell_starts],
        "highs": sorted_values[np.append(cell_starts[1:], len(rows)) - 1],
        "vectors": vectors,
    }
    return {"first_id": rows["id"][0].as_py(), "components": vectors.size} | {
        n: _serialize_array(a) for n, a in arrays.items()
    }


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


class _Page:
    """An index page deserialized for searching."""

    def __init__(self, record: dict) -> None:
        fields = ("ids", "cells", "lows", "highs", "vectors")
        self.ids, cells, lows, highs, self._vectors = (
            np.load(io.BytesIO(record[field])) for field in fields
        )
        low, high = (
            np.take_along_axis(boundaries.astype(float), cells, axis=0)
            for boundaries in (lows, highs)
        )
        self._centres = (high + low) / 2
        # Pad the radii by more than the floating-point summation error so the bounds hold for any integer input.
        self._radii = (high - low) / 2 + (np.abs(high) + np.abs(low)) * 2.0**-36

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for every query-row pair, using only the cells."""
        shared_dims = slice(min(queries.shape[1], self._centres.shape[1]))
        queries = queries[:, shared_dims].astype(float)
        estimate = queries @ self._centres[:, shared_dims].T
        max_error = np.abs(queries) @ self._radii[:, shared_dims].T
        return np.ceil(estimate - max_error), np.floor(estimate + max_error)

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each ``queries[i]`` with the vector at index ``rows[i]``."""
        shared_dims = slice(min(queries.shape[1], self._centres.shape[1]))
        return np.einsum(
            "ij,ij->i",
            queries[:, shared_dims],
            self._vectors[rows, shared_dims],
            dtype=np.int64,
        )


class _TopKResults:
    """Running top-k results for a block of queries, sorted by descending score."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        self._query_ids = queries["id"].to_numpy()
        self._queries = to_matrix(queries["vector"], np.int64)
        self._k = k
        self._scores = np.full((len(queries), k), NO_SCORE)
        self._ids = np.full((len(queries), k), NO_ID)

    def visit(self, page: _Page) -> None:
        """Prune the page by score bounds, then score candidates by descending upper bound until none can reach the top k."""
        lower_bounds, upper_bounds = page.bounds(self._queries)
        is_self_match = self._query_ids[:, None] == page.ids
        lower_bounds[is_self_match] = upper_bounds[is_self_match] = -np.inf
        threshold = np.partition(np.hstack([lower_bounds, self._scores]), -self._k)[
            :, [-self._k]
        ]
        query_idx, row_idx = np.nonzero(upper_bounds >= threshold)
        row_idx = row_idx[np.lexsort((-upper_bounds[query_idx, row_idx], query_idx))]
        candidate_rank = np.arange(len(query_idx)) - np.searchsorted(
            query_idx, query_idx
        )

        read_limit = 0
        while len(query_idx):
            bound = upper_bounds[query_idx, row_idx]
            kth_score = self._scores[query_idx, -1]
            can_qualify = (bound > kth_score) | (
                (bound == kth_score) & (page.ids[row_idx] < self._ids[query_idx, -1])
            )
            read_limit += min(max(read_limit, self._k), READ_BATCH_SIZE)
            in_batch = can_qualify & (candidate_rank < read_limit)
            deferred = can_qualify & (candidate_rank >= read_limit)
            self._admit(
                query_idx[in_batch],
                page.ids[row_idx[in_batch]],
                page.scores(self._queries[query_idx[in_batch]], row_idx[in_batch]),
            )
            query_idx = query_idx[deferred]
            row_idx = row_idx[deferred]
            candidate_rank = candidate_rank[deferred]

    def results(self) -> pa.Table:
        """Return the current results. A query may have fewer than k rows."""
        query_idx, _ = filled_idx = np.nonzero(self._scores != NO_SCORE)
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": self._ids[filled_idx],
                "score": self._scores[filled_idx],
            }
        )

    def _admit(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        all_query_idx = np.arange(len(self._queries))
        query = np.append(all_query_idx.repeat(self._k), query)
        ids = np.append(self._ids, ids)
        scores = np.append(self._scores, scores)
        order = np.lexsort((ids, ~scores, query))
        top_k_idx = order[
            np.searchsorted(query[order], all_query_idx)[:, None] + np.arange(self._k)
        ]
        self._ids, self._scores = ids[top_k_idx], scores[top_k_idx]


def _search_tile(queries: pa.Table, pages: pa.Table, k: int) -> pa.Table:
    num_components = sum(len(chunk.flatten()) for chunk in queries["vector"].chunks)
    block_size = min(
        max(1, QUERY_BLOCK_COMPONENTS * len(queries) // max(num_components, 1)),
        PAGE_ROWS,
    )
    blocks = [
        _TopKResults(queries[start : start + block_size], k)
        for start in range(0, max(len(queries), 1), block_size)
    ]
    for page_idx in range(len(pages)):
        page = _Page(pages[page_idx : page_idx + 1].to_pylist()[0])
        for block in blocks:
            block.visit(page)
    return pa.concat_tables(block.results() for block in blocks)
