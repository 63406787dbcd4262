"""Conversions between Arrow batches and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), dtype=dtype)
    return values.reshape(len(vectors), values.size // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(num_rows + 1) * num_cols, pa.int32()), matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_rows_by_index(
    matrix: np.ndarray, row_indices: np.ndarray, bag_sizes: np.ndarray
) -> np.ndarray:
    """Sum matrix rows per bag. ``row_indices`` holds the concatenated row indices of all bags.

    Bags are sorted by descending size, so step n adds the n-th row of all remaining bags in one vectorized operation.
    """
    order = np.argsort(-bag_sizes, kind="stable")
    starts = (np.cumsum(bag_sizes) - bag_sizes)[order]
    active_counts = len(bag_sizes) - np.cumsum(np.bincount(bag_sizes))[:-1]
    sums = np.zeros((len(bag_sizes), matrix.shape[1]), matrix.dtype)
    for step, num_active in enumerate(active_counts):
        sums[:num_active] += matrix[row_indices[starts[:num_active] + step]]
    return sums[np.argsort(order)]


def sum_rows_by_name(
    bags: pa.ListArray, row_names: pa.Array, matrix: np.ndarray
) -> np.ndarray:
    """Sum the matrix rows named in each bag, ignoring unknown names."""
    row_indices = pc.index_in(pc.list_flatten(bags), row_names).fill_null(-1).to_numpy()
    is_known = row_indices >= 0
    bag_indices = pc.list_parent_indices(bags).to_numpy()[is_known]
    return sum_rows_by_index(
        matrix, row_indices[is_known], np.bincount(bag_indices, minlength=len(bags))
    )


def replace_surrogates(text: str) -> str:
    """Replace lone surrogates with '?'. Escape sequences can produce them, and Arrow rejects them."""
    return text if text.isascii() else text.encode(errors="replace").decode()
