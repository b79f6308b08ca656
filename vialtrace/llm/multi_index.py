"""An inverted multi-index over unit vectors. See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).

Each half of a vector has its own codebook, and a cell is a pair of codewords, so ``k`` codewords per half
give ``k * k`` cells. The squared distance to a cell is the sum of the squared distances to its two codewords.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from vialtrace.llm.vectors import normalize_rows

# Shuffling a vector to one more cell costs about a thousand comparisons, so smaller cells would not be faster.
VECTORS_PER_CELL = 1024
MIN_CODEWORDS = 8
SAMPLES_PER_CODEWORD = 8
# Unconverged codebooks increase run time but do not reduce recall, because the margin is calibrated after fitting.
KMEANS_ITERATIONS = 8
CALIBRATION_PAIRS = 20_000
BALL_SEEDS = 256
MIN_BALL_SAMPLES = 64
BLOCK_ROWS = 1024
NO_BALL = -1


@dataclass(frozen=True)
class MultiIndex:
    """A fitted inverted multi-index, which is smaller than its training sample.

    Attributes:
        codebooks: The codewords for each half of a vector.
        margin: A vector probes every cell whose squared distance is within this margin of its nearest cell's.
        pivots: Centres of tight balls containing a significant fraction of all vectors, such as near-duplicate clusters.
        ball_cosine: Any two vectors with at least this cosine similarity to the same pivot meet the threshold.
    """

    codebooks: tuple[np.ndarray, ...]
    margin: float
    pivots: np.ndarray
    ball_cosine: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        threshold: float,
        target_recall: float,
    ) -> MultiIndex:
        """Fit an index sized for ``num_vectors``, calibrating the margin on pairs exactly at the threshold."""
        rng = np.random.default_rng(0)
        ball_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
        pivots, sample = _extract_balls(sample, threshold, ball_cosine)
        target_codewords = max(math.sqrt(num_vectors / VECTORS_PER_CELL), MIN_CODEWORDS)
        num_codewords = math.ceil(
            min(target_codewords, len(sample) / SAMPLES_PER_CODEWORD)
        )
        codebooks = tuple(
            _fit_k_means(half, num_codewords, rng) for half in _split_halves(sample)
        )
        margins = _distance_margins(
            *_make_calibration_pairs(threshold, sample, rng), codebooks
        )
        return cls(
            codebooks,
            float(np.quantile(margins, target_recall, method="higher")),
            pivots,
            ball_cosine,
        )

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of cells each vector probes, and the flattened cell ids ordered by vector, then distance.

        This is a vectorized multi-sequence algorithm. With both codebooks sorted by distance, the next cell is always
        the first unvisited one in some row, and a row becomes a candidate once the previous row has been visited.
        """
        distances = [
            _squared_distances(half, codebook)
            for half, codebook in zip(_split_halves(vectors), self.codebooks)
        ]
        row_codewords, column_codewords = (
            np.argsort(half, axis=1) for half in distances
        )
        row_distances, column_distances = (
            np.sort(half - half.min(axis=1, keepdims=True)) for half in distances
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        next_column = np.zeros(row_distances.shape, np.int32)

        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        while len(active):
            candidate_rows = slice(len(cells) + 1)
            frontier = (
                row_distances[active, candidate_rows]
                + column_distances[active[:, None], next_column[active, candidate_rows]]
            )
            within_margin = frontier.min(axis=1) <= self.margin
            active = active[within_margin]
            row = frontier.argmin(axis=1)[within_margin]
            column = next_column[active, row]
            vector_indices.append(active)
            cells.append(
                row_codewords[active, row] * column_codewords.shape[1]
                + column_codewords[active, column]
            )
            next_column[active, row] += 1
        vector_indices = np.concatenate(vector_indices)
        return (
            np.bincount(vector_indices),
            np.concatenate(cells)[np.argsort(vector_indices, kind="stable")],
        )

    def balls(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first ball containing each vector, or ``NO_BALL``."""
        in_ball = np.pad(vectors @ self.pivots.T >= self.ball_cosine, ((0, 0), (1, 0)))
        return in_ball.argmax(axis=1) + NO_BALL


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each codeword, up to an additive constant per point."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    blocks = np.split(points, range(BLOCK_ROWS, len(points), BLOCK_ROWS))
    return np.concatenate(
        [_squared_distances(block, codebook).argmin(axis=1) for block in blocks]
    )


def _fit_k_means(
    points: np.ndarray, num_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit a codebook with Lloyd's algorithm, dropping empty clusters."""
    codebook = points[rng.choice(len(points), num_codewords, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        _, assignments, cluster_sizes = np.unique(
            _nearest_codewords(points, codebook),
            return_inverse=True,
            return_counts=True,
        )
        codebook = np.zeros((len(cluster_sizes), points.shape[1]))
        np.add.at(codebook, assignments, points / cluster_sizes[assignments, None])
    return codebook


def _extract_balls(
    sample: np.ndarray, threshold: float, ball_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivots, and the sample with each ball replaced by its pivot so near duplicates do not skew the fit."""
    pivots = sample[:0]
    unassigned = np.ones(len(sample), bool)
    for seed in range(min(BALL_SEEDS, len(sample))):
        if (
            not unassigned[seed]
            or (neighbors := unassigned & (sample @ sample[seed] >= threshold)).sum()
            < MIN_BALL_SAMPLES
        ):
            continue
        pivot = normalize_rows(sample[neighbors].mean(axis=0, keepdims=True))
        if (
            members := unassigned & (sample @ pivot[0] >= ball_cosine)
        ).sum() >= MIN_BALL_SAMPLES:
            pivots = np.vstack([pivots, pivot])
            unassigned = unassigned & ~members
    return pivots, np.vstack([sample[unassigned], pivots])


def _make_calibration_pairs(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build worst-case pairs by rotating sampled vectors towards other sampled vectors by the threshold angle."""
    queries, targets = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    targets = targets + rng.normal(scale=1e-6, size=targets.shape)
    orthogonal = normalize_rows(
        targets - (targets * queries).sum(axis=1, keepdims=True) * queries
    )
    return queries, cosine * queries + math.sqrt(1 - cosine**2) * orthogonal


def _distance_margins(
    queries: np.ndarray, neighbors: np.ndarray, codebooks: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return each query's squared distance to its neighbor's cell minus the squared distance to its own cell."""
    margins = np.zeros(len(queries))
    for query_half, neighbor_half, codebook in zip(
        _split_halves(queries), _split_halves(neighbors), codebooks
    ):
        query_codewords, neighbor_codewords = (
            codebook[_nearest_codewords(points, codebook)]
            for points in (query_half, neighbor_half)
        )
        margins += (
            (query_half - neighbor_codewords) ** 2 - (query_half - query_codewords) ** 2
        ).sum(axis=1)
    return np.maximum(margins, 0)
