"""Vectorised operations on ragged arrays, represented as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=-1, dtype=dtype
    )
    sums = np.zeros((*values.shape[:-1], len(is_nonempty)), nonempty_sums.dtype)
    sums[..., is_nonempty] = nonempty_sums
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and each element that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def repeated_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of all elements in runs of length two or more."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return ~is_singleton


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def window_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the `window_size` tokens starting at each position. Windows are truncated at the end of the array."""
    hashes = tokens.astype(np.uint64)
    for shift in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += tokens[shift:]
    return mix(hashes)


def full_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions where a window of `window_size` elements fits within the row."""
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    mask = np.ones(offsets[-1], bool)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches with a total size of at most `limit`. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch
