"""Feature hashing of texts into sparse term vectors (Weinberger et al. 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tileloom.llm.arrays import (
    mix,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    run_start_mask,
    full_window_mask,
    window_hashes,
)
from tileloom.llm.texts import Spans, Texts

BUCKET_BITS = 19
BUCKETS = 1 << BUCKET_BITS

# Term occurrences as parallel arrays of text indices and term hashes.
Terms = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, parts: Sequence[CsrMatrix]) -> CsrMatrix:
        part_arrays = (
            (np.diff(part.offsets), part.columns, part.values) for part in parts
        )
        lengths, columns, values = map(np.concatenate, zip(*part_arrays))
        return cls(lengths_to_offsets(lengths), columns, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> CsrMatrix:
        entries = concat_ranges(self.offsets[rows], self.lengths[rows])
        return CsrMatrix(
            lengths_to_offsets(self.lengths[rows]),
            self.columns[entries],
            self.values[entries],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights[self.columns] * self.values, self.offsets, np.float64)

    def transposed_dot(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, self.lengths) * self.values,
            num_columns,
        )


def word_ngrams(words: Spans, size: int) -> Terms:
    is_full_window = full_window_mask(words.offsets, size)
    return (
        words.text_numbers[is_full_window],
        window_hashes(words.hashes, size)[is_full_window],
    )


def character_ngrams(texts: Texts, size: int) -> Terms:
    strings = [item.decode(errors="replace") for item in texts.items]
    offsets = lengths_to_offsets([len(string) for string in strings])
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    is_full_window = full_window_mask(offsets, size)
    return (
        row_indices(offsets)[is_full_window],
        window_hashes(code_points, size)[is_full_window],
    )


def word_stems(words: Spans, size: int) -> Terms:
    """Hash the first `size` bytes (at most 8) of each word, skipping shorter words."""
    has_min_length = words.lengths >= size
    stems = words.texts.octets[words.starts[has_min_length]] << (64 - 8 * size)
    return words.text_numbers[has_min_length], mix(stems)


def count_terms(term_groups: Sequence[Terms], num_texts: int) -> CsrMatrix:
    """Count each text's terms in each of the `BUCKETS` hash buckets. Supports at most 4096 texts per call."""
    keys = [
        text_indices.astype(np.uint32) << BUCKET_BITS
        | (hashes >> (64 - BUCKET_BITS)).astype(np.uint32)
        for text_indices, hashes in term_groups
    ]
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    offsets = np.searchsorted(
        keys, np.arange(num_texts + 1, dtype=np.uint32) << BUCKET_BITS
    )
    return CsrMatrix(
        offsets, (keys & (BUCKETS - 1)).astype(np.int32), counts.astype(np.float32)
    )


def sqrt_term_frequencies(counts: CsrMatrix) -> CsrMatrix:
    """Return square roots of relative term frequencies, so rows have unit L2 norm regardless of text length."""
    totals = np.repeat(row_sums(counts.values, counts.offsets), counts.lengths)
    return CsrMatrix(counts.offsets, counts.columns, np.sqrt(counts.values / totals))
