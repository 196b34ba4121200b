"""Conversions between Arrow batches and NumPy arrays, for code that runs on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def column_values(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def feature_matrix(batch: pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    """Return an ``(n_events, n_features)`` matrix, with null and non-finite values set to NaN."""
    matrix = np.empty((batch.num_rows, len(features)), order="F")
    for col_idx, name in enumerate(features):
        matrix[:, col_idx] = column_values(batch, name)
    matrix[np.isinf(matrix)] = np.nan
    return matrix


def bin_numbers(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bin indices: 0 for NaN, otherwise 1 plus the number of edges below the value. Supports up to 254 edges."""
    return (values > edges[:, None]).view(np.uint8).sum(
        axis=0, dtype=np.uint8
    ) + ~np.isnan(values)


def list_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length lists to matrix rows, with null and non-finite values set to NaN."""
    matrix = (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )
    return np.where(np.isinf(matrix), np.nan, matrix)


def list_matrix_transposed(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Return the transpose of ``list_matrix``, with the values of each list position contiguous in memory."""
    return np.ascontiguousarray(list_matrix(list_array, width).T)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, mapping NaN to null."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat index ``i`` ``counts[i]`` times. Return the repeated indices and each one's offset within its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def logistic(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def mixed(key, salt) -> np.ndarray:
    """Hash two integer arrays into one with the SplitMix64 finalizer, so sampling is deterministic on task retries."""
    with np.errstate(over="ignore"):
        state = (
            np.asarray(key).astype(np.uint64)
            + (np.asarray(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
        )
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)


def uniform(key, salt) -> np.ndarray:
    """Return a deterministic uniform sample in [0, 1) for each (key, salt) pair."""
    return (mixed(key, salt) >> 11).astype(np.int64) / 2.0**53
