"""Conversions between Arrow list columns and NumPy arrays."""

import math

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix, mapping null to NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def to_symmetric_matrices(upper_triangles: pa.Array) -> np.ndarray:
    """Expand each list, an upper triangle packed in row-major order, into a symmetric matrix."""
    entries = to_matrix(upper_triangles)
    size = math.isqrt(2 * entries.shape[1])
    rows, columns = np.triu_indices(size)
    matrices = np.empty((len(entries), size, size))
    matrices[:, rows, columns] = matrices[:, columns, rows] = entries
    return matrices
