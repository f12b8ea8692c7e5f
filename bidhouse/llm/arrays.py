"""Helpers for ragged arrays stored as flat values. Sequence i spans `bounds[i]:bounds[i + 1]`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive sequences to boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def chunk_bounds_by_weight(weights: np.ndarray, limit: int) -> list[int]:
    """Return bounds of contiguous chunks, each weighing under `limit` without its last element."""
    return run_bounds(sizes_to_bounds(weights)[:-1] // limit).tolist()


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), width)
