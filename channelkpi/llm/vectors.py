"""Conversions between Arrow vector columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# True if ``vector`` is non-null and has no null or non-finite component. array_contains returns
# null when there is no match and the array has a null, and unlike a lambda it supports codegen.
IS_FINITE_SQL = " AND ".join(
    f"NOT array_contains(CAST(vector AS array<double>), double('{value}'))"
    for value in ("NaN", "Infinity", "-Infinity")
)


def to_padded_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert lists of at most ``dimension`` numbers to matrix rows, zero-padding shorter ones."""
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * dimension:
        return values.reshape(len(vectors), dimension)
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
