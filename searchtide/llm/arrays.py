"""Executor-side helpers for ragged arrays, where list i is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text. This size keeps them in CPU cache.
SLICE_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position within that list, given list lengths."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - lengths_to_offsets(lengths)[list_indices],
    )


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans; empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of numeric lists of length `width` to a matrix, one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def slice_by_text_bytes(*columns: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `size` bytes of text each. Individual texts are never split."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 64 for column in columns
    )
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(row_sizes)[:-1] // size)) + 1
    )
    return (
        slice(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), len(row_sizes)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_text_bytes(batch["text"])
    )
