"""Tests that compare VA-file top-k search with a brute-force reference."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_reference_sql
from tests.llm.texts import with_conflicting_columns
from tests.records import NAN, values
from vialtrace.llm import queries, va_file
from vialtrace.runtime import materialize, create_small_df


def table(spark, rows: list[tuple], element_type: str = "long"):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_small_df(
        spark, records, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_search(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def search_in_one_task(
    rows: list[tuple], query_rows: list[tuple], k: int, bits: int
) -> list[tuple]:
    def to_record_batch(batch_rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"id": vec_id, "vector": vector} for vec_id, vector in batch_rows]
        )

    pages = pa.Table.from_pylist(
        [
            va_file._build_page(to_record_batch(rows[start::2]), bits)
            for start in range(2)
        ]
    )
    results = va_file._search_tile(pa.table(to_record_batch(query_rows)), pages, k)
    return sorted(zip(*results.to_pydict().values()))


@pytest.mark.parametrize("bits, largest", [(1, 100), (6, 2), (8, 128), (8, 10**9)])
def test_search_is_exact_at_any_precision_with_ties_and_large_scores(bits, largest):
    rng = np.random.default_rng(bits)
    vectors = rng.choice([-largest, largest], (300, 8)) + rng.integers(-2, 3, (300, 8))
    rows = list(enumerate([[0] * 8, *vectors.tolist()]))
    expected = sorted(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_search(rows, rows[::10], 7)
    )
    assert search_in_one_task(rows, rows[::10], 7, bits) == expected


def test_search_reads_few_exact_vectors_despite_duplicates(monkeypatch):
    vectors = np.random.default_rng(1).normal(0, 32, (4_000, 64)).astype(int)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    read_counts = []
    original_scores = va_file._Page.scores
    monkeypatch.setattr(
        va_file._Page,
        "scores",
        lambda *args: read_counts.append(len(args[-1])) or original_scores(*args),
    )
    search_in_one_task(rows, rows[:30], 5, bits=6)
    assert sum(read_counts) < 0.03 * 30 * len(rows)


def test_merges_results_across_tiles(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(va_file, "TILE_COMPONENTS", 150)
    rng = np.random.default_rng(2)
    rows = list(
        zip(rng.permutation(600).tolist(), rng.integers(-3, 4, (600, 6)).tolist())
    )
    index_df = materialize(va_file.build_index(table(spark, rows), bits=2))
    assert values(
        va_file.search(index_df, table(spark, rows[:70]), 5), "*"
    ) == brute_force_search(rows, rows[:70], 5)


def test_handles_invalid_ragged_and_duplicate_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [NAN]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [9.0]),
    ]
    rows = [
        (0, [1.0, 0.5]),
        (1, [-0.1]),
        (2, []),
        (3, [0.5, 0.5, 7.0]),
        (3, [0.5, 0.5, 7.0]),
        *invalid_rows,
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, "double"))
    vectors_df = vectors_df.withColumn("embedding", va_file.to_integers("embedding", 2))
    valid_rows = [(0, [2, 1]), (1, [-1]), (2, []), (3, [1, 1, 14]), (3, [1, 1, 14])]
    assert values(
        va_file.search(va_file.build_index(vectors_df), vectors_df, 9), "*"
    ) == brute_force_search(valid_rows, valid_rows[:4], 9)


def test_empty_index_or_queries_return_no_results(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        values(va_file.search(va_file.build_index(empty_df), non_empty_df, 5), "*")
        == []
    )
    assert (
        values(va_file.search(va_file.build_index(non_empty_df), empty_df, 5), "*")
        == []
    )


def test_nearest_vectors_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_reference_sql(
        queries.nearest_vectors(spark, str(data_dir)), "nearest_vectors", data_dir
    )
