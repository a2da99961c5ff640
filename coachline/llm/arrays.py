"""NumPy helpers for hashing and ragged arrays. A ragged array is stored as flat values plus row lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning ``fill_value`` for empty rows."""
    non_empty = lengths > 0
    reduced = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], axis=0
    )
    result = np.full((len(lengths), *values.shape[1:]), fill_value, reduced.dtype)
    result[non_empty] = reduced
    return result


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row. Booleans count as 0 or 1, and unsigned hashes wrap on overflow."""
    return reduce_rows(np.add, values, lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive row slices costing at most ``max_cost`` each. A row over the limit gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
