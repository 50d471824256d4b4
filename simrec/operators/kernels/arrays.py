"""Conversions between Arrow list columns and NumPy matrices, plus NumPy helpers."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of vector pairs gathered per chunk of dot products, sized to stay in the CPU cache.
DOT_CHUNK_PAIRS = 2048


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of valid vectors to a float64 matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a non-empty array to an Arrow column with one flattened list per row."""
    offsets = np.arange(0, rows.size + 1, rows[0].size, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def to_half_precision(vectors: pa.Array) -> pa.Array:
    """Encode vectors as a binary column of float16 values; null vectors become empty bytes."""
    values = pc.list_flatten(vectors).to_numpy().astype("f2")
    end_offsets = (
        pc.list_value_length(vectors).fill_null(0).to_numpy().cumsum() * values.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(np.r_[0, end_offsets].astype("i4")),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(vectors), buffers)


def strips(total: int, batch_size: int) -> list[np.ndarray]:
    """Split ``range(total)`` into evenly sized batches of at most ``batch_size`` indices."""
    return np.array_split(np.arange(total), math.ceil(total / batch_size))


def top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's ``count`` highest scores, unsorted."""
    return np.argpartition(scores, -min(count, scores.shape[1]), axis=1)[:, -count:]


def rowwise_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot products of ``left[left_rows]`` and ``right[right_rows]``."""
    products = np.empty(len(left_rows))
    for start in range(0, len(products), DOT_CHUNK_PAIRS):
        chunk = np.s_[start : start + DOT_CHUNK_PAIRS]
        products[chunk] = np.vecdot(left[left_rows[chunk]], right[right_rows[chunk]])
    return products


def count_prior_duplicates(codes: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each element of ``codes``."""
    order = np.argsort(codes, kind="stable")
    counts = np.empty_like(order)
    counts[order] = np.arange(len(codes)) - codes[order].searchsorted(codes[order])
    return counts
