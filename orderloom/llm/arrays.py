"""NumPy helpers for ragged arrays: variable-length items concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence, Sized

import numpy as np


def compute_offsets(items: Sequence[Sized]) -> np.ndarray:
    """Return each item's start offset in the concatenated array, followed by the total length."""
    return np.cumsum([0, *map(len, items)], dtype=np.int64)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of equal values."""
    starts = find_run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)], strict=False)


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_values`` for each key, returning the positions and a mask of the keys found."""
    if not len(sorted_values):
        return np.zeros(len(keys), np.intp), np.zeros(len(keys), bool)
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return positions, sorted_values[positions] == keys


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
