"""Tests for embedding deduplication, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparing import assert_matches_reference_sql
from tests.llm.graphs import reference_component_ids
from tests.llm.texts import with_conflicting_columns
from tests.records import NAN, values
from vialtrace.llm import embedding_dedup, queries
from vialtrace.llm.multi_index import NO_BALL, MultiIndex
from vialtrace.llm.vectors import normalize_rows
from vialtrace.runtime import materialize, create_small_df


def table(spark, vectors: list, ids: list | None = None):
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in zip(ids or range(len(vectors)), vectors)
    ]
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def rotate_to_cosine(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_index_probes_nearest_cells_first_and_meets_recall_at_threshold():
    rng = np.random.default_rng(1)
    index = MultiIndex.fit(
        normalize_rows(rng.normal(size=(4_000, 64))),
        1_600_000,
        0.95,
        target_recall=0.97,
    )
    vectors = normalize_rows(rng.normal(size=(2_000, 64)))
    probe_counts, cells = index.traverse(vectors)
    probe_lists = np.split(cells, np.cumsum(probe_counts)[:-1])

    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    for vector, probes in zip(vectors[:50], probe_lists):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert list(probes) == list(
            np.argsort(distances)[: (distances <= distances.min() + index.margin).sum()]
        )
    neighbour_probe_counts, neighbour_cells = index.traverse(
        rotate_to_cosine(vectors, 0.95, rng)
    )
    nearest_cells = neighbour_cells[
        np.cumsum(neighbour_probe_counts) - neighbour_probe_counts
    ]
    assert (
        np.mean([cell in probes for cell, probes in zip(nearest_cells, probe_lists)])
        >= 0.97
    )
    assert probe_counts.mean() < len(centroids) / 50


def test_dense_cluster_forms_ball_with_all_pairs_above_threshold():
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(600, 32)))
    sample = rng.permutation(
        np.vstack(
            [
                base,
                rotate_to_cosine(base[[0] * 300], rng.uniform(0.97, 1, (300, 1)), rng),
            ]
        )
    )
    members = sample[
        MultiIndex.fit(sample, len(sample), 0.95, 0.99).balls(sample) != NO_BALL
    ]
    assert 64 <= len(members) < 300 and (members @ members.T).min() >= 0.95


def test_no_false_positives_and_high_recall_on_skewed_data(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_COMPONENTS", 60 * 32)
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(400, 32)))
    neighbours = rotate_to_cosine(base, rng.choice([0.949, 0.951, 0.98], (400, 1)), rng)
    dense_cluster = rotate_to_cosine(
        base[[0] * 400], rng.uniform(0.97, 1, (400, 1)), rng
    )
    vectors = rng.permutation(
        np.vstack(
            [base, 3 * neighbours, dense_cluster, dense_cluster[:20], base[[1] * 200]]
        )
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )

    vectors_df = table(spark, vectors.tolist())
    result = materialize(embedding_dedup.near_duplicates(vectors_df))
    _, degrees, groups, is_kept = map(np.array, zip(*values(result, "*")))
    expected_groups = np.array(
        reference_component_ids(adjacency, np.arange(len(vectors)))
    )
    assert (degrees <= adjacency.sum(axis=1)).all() and (
        expected_groups[groups] == expected_groups
    ).all()
    assert (
        degrees[adjacency.sum(axis=1) == 1].mean() > 0.97
        and (groups == expected_groups).mean() > 0.99
    )
    assert (is_kept == (groups == np.arange(len(vectors)))).all()
    assert embedding_dedup.measure_recall(vectors_df, result) == pytest.approx(
        degrees.sum() / adjacency.sum()
    )
    assert degrees.sum() > 0.995 * adjacency.sum()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [math.inf, 0.0],
    ]
    rows = [
        (10, [1.0]),
        (11, [1e300, 0.0, 0.0]),
        (11, [1e300, 0.0, 0.0]),
        (None, [1e-300, 1e-301]),
        (12, [0.0, 1.0]),
    ]
    rows += enumerate(invalid_vectors)
    vectors_df = with_conflicting_columns(
        table(spark, [vector for _, vector in rows], [vec_id for vec_id, _ in rows])
    )
    assert values(embedding_dedup.near_duplicates(vectors_df), "*") == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[
            (10, 3, 10, True),
            (11, 3, 10, False),
            (11, 3, 10, False),
            (12, 0, 12, True),
            (None, 3, 10, False),
        ],
    ]


def test_index_supports_one_dimensional_vectors():
    vectors = np.array([[1.0], [-1.0]])
    assert list(MultiIndex.fit(vectors, 2, 0.95, 0.99).traverse(vectors)[0]) == [1, 1]


def test_handles_empty_input(spark):
    assert values(embedding_dedup.near_duplicates(table(spark, [])), "*") == []


def test_embedding_groups_query_matches_reference_sql(spark, data_root):
    corpus_dir = data_root / "sf0.001"
    assert_matches_reference_sql(
        queries.embedding_groups(spark, str(corpus_dir)), "embedding_groups", corpus_dir
    )
