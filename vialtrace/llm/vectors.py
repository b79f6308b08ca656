"""Helpers for validating vector columns and converting them to and from NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite(vector: Column) -> Column:
    """Return true only if the vector is non-null and has no null, NaN or infinite component."""
    return forall(vector, lambda component: F.abs(component.cast("double")) < math.inf)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, dimensions: int | None = None
) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded to ``dimensions`` (by default, the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), lengths.max(initial=0) if dimensions is None else dimensions),
        dtype,
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. The inverse of :func:`to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
