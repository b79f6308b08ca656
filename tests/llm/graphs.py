"""Brute-force reference implementation of connected components."""

from __future__ import annotations

import numpy as np


def reference_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> list[int]:
    """Return the minimum ID in each node's connected component, given a symmetric adjacency matrix."""
    while not np.array_equal(
        ids,
        next_ids := np.minimum(ids, np.where(adjacency, ids, ids.max()).min(axis=1)),
    ):
        ids = next_ids
    return ids.tolist()
