"""Helpers for ragged arrays: variable-length sequences stored in one flat NumPy array.

Segments are contiguous and `bounds` holds their offsets: segment i is `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Sequence

import numpy as np

_ROWS_IN_CACHE = 2048


def bounds_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the bounds of contiguous segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start:start + size`."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the matrix rows for each segment of `row_indices`, as in a sparse-dense matrix product."""
    sizes = np.diff(bounds)
    sums = np.zeros((len(sizes), matrix.shape[1]), matrix.dtype)
    size_order = np.argsort(sizes)
    for size_group in np.split(size_order, run_starts(sizes[size_order]))[1:]:
        size = sizes[size_group[0]]
        batch_size = _ROWS_IN_CACHE // (size + 1) + 1
        for offset in range(0, size, _ROWS_IN_CACHE):
            offsets = np.arange(offset, min(size, offset + _ROWS_IN_CACHE))[:, None]
            for start in range(0, len(size_group), batch_size):
                batch = size_group[start : start + batch_size]
                sums[batch] += matrix.take(
                    row_indices[bounds[batch] + offsets], axis=0
                ).sum(axis=0)
    return sums
