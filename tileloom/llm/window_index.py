"""A prefix-filtered containment join between benchmark windows and texts (Chaudhuri, Ganti and Kaushik 2006).

A window is a set of (shingle, position) pairs. A document span of the same length contains the window if it matches
the required number of pairs. If k of n may be missing, at least one of any k + 1 must match, so only the k + 1
rarest are indexed (just one for exact containment). Each index hit determines the start of a candidate span.
Candidates that cross a document boundary are dropped, and the rest are fully verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tileloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    full_window_mask,
    window_hashes,
)
from tileloom.llm.texts import ALPHANUMERIC, Spans, Texts

# Number of windows per chunk when selecting prefixes, and of candidates per chunk when verifying.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: at least `percent`% of the shingles in `window_words` consecutive words of an item must match."""

    window_words: int = 13
    shingle_words: int = 3
    percent: int = 100

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"out of range: {self}")


def split_benchmark_words(texts: Texts) -> Spans:
    return texts.lowered().runs(ALPHANUMERIC)


class HashSet:
    """A sorted set of 64-bit hashes with a bitmap prefilter that rejects most non-members before binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.members = np.unique_counts(hashes).values
        bits = len(self.members).bit_length() + 4
        self._shift = 64 - bits
        self._flags = np.zeros(1 << bits, bool)
        self._flags[self.members >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the input hashes that are in the set, and their indices in `members`."""
        positions = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        member_indices = np.searchsorted(self.members, hashes[positions])
        is_member = self.members.take(member_indices, mode="clip") == hashes[positions]
        return positions[is_member], member_indices[is_member]


class Windows:
    """Deduplicated sliding windows over benchmark items.

    An item shorter than a window forms a single window, and one shorter than a shingle forms a single shingle.
    """

    def __init__(self, items: Sequence[bytes], overlap: OverlapConfig) -> None:
        batches = [
            split_benchmark_words(texts) for texts in Texts.batches([*items, b""])
        ]
        words, word_counts = (
            np.concatenate(parts)
            for parts in zip(*((batch.hashes, batch.counts) for batch in batches))
        )
        windows_per_item = np.where(
            word_counts > 0, np.maximum(word_counts - overlap.window_words + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(len(word_counts)), windows_per_item)
        starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], windows_per_item)
        lengths = np.minimum(word_counts, overlap.window_words)[item_indices]

        keys = mix(lengths.view(np.uint64))
        for position in range(overlap.window_words):
            keys = mix(
                keys * GOLDEN_GAMMA
                + words.take(starts + position, mode="clip") * (position < lengths)
            )
        order = np.lexsort((item_indices, keys))
        order = order[run_start_mask(keys[order], item_indices[order])]
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        self.items = item_indices[order]
        self.item_offsets = np.append(group_starts, len(order))

        self.lengths = lengths[order[group_starts]]
        shingle_sizes = np.minimum(self.lengths, overlap.shingle_words)
        self.shingle_counts = self.lengths - shingle_sizes + 1
        self.required = -(-self.shingle_counts * overlap.percent // 100)
        self._sizes = np.union1d(shingle_sizes, [overlap.shingle_words])
        self.layers = np.searchsorted(self._sizes, shingle_sizes)
        self.shingles = self.shingles_of(words)
        self.firsts = self.layers * len(words) + starts[order[group_starts]]
        is_used = np.zeros(len(self.shingles), bool)
        for position in range(overlap.window_words):
            is_used[self.firsts[position < self.shingle_counts] + position] = True
        self.vocabulary = HashSet(self.shingles[is_used])

    def shingles_of(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hash at every word position, concatenating one layer per shingle size in use."""
        return np.concatenate([window_hashes(words, size) for size in self._sizes])

    def occurring_shingles(self, words: Spans) -> np.ndarray:
        """Return the `vocabulary` index for each occurrence of a window shingle in `words`."""
        positions, vocab_indices = self.vocabulary.find(self.shingles_of(words.hashes))
        return vocab_indices[
            np.concatenate(
                [full_window_mask(words.offsets, size) for size in self._sizes]
            )[positions]
        ]


class PrefixIndex:
    """An inverted index from each window's rarest shingles to the window ID and their position in the window."""

    def __init__(self, windows: Windows, frequencies: np.ndarray) -> None:
        self.windows = windows
        shingle_freqs = frequencies.take(
            np.searchsorted(windows.vocabulary.members, windows.shingles), mode="clip"
        )
        chunks = np.array_split(
            np.arange(len(windows.lengths)), 1 + len(windows.lengths) // _CHUNK_SIZE
        )
        window_ids, positions = (
            np.concatenate(parts)
            for parts in zip(
                *(self._prefixes(chunk, shingle_freqs) for chunk in chunks)
            )
        )
        tokens = windows.shingles[windows.firsts[window_ids] + positions]
        order = np.argsort(tokens)
        self.tokens = HashSet(tokens)
        self._numbers = window_ids[order]
        self._places = positions[order]
        self._offsets = np.append(
            np.flatnonzero(run_start_mask(tokens[order])), len(tokens)
        )

    def occurrences(self, words: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield verified window matches in chunks of (start word positions, window IDs)."""
        windows = self.windows
        shingles = self.windows.shingles_of(words.hashes)
        shingle_indices, token_indices = self.tokens.find(shingles)
        for probes, postings in expand_in_chunks(self._offsets, token_indices):
            window_ids = self._numbers[postings]
            hit_positions = shingle_indices[probes] % len(words.hashes)
            starts = hit_positions - self._places[postings]
            text_indices = words.text_numbers[hit_positions]
            in_bounds = (starts >= words.offsets[text_indices]) & (
                starts + windows.lengths[window_ids] <= words.offsets[text_indices + 1]
            )
            starts = starts[in_bounds]
            window_ids = window_ids[in_bounds]

            counts = windows.shingle_counts[window_ids]
            candidate_shingles = shingles[
                concat_ranges(
                    windows.layers[window_ids] * len(words.hashes) + starts, counts
                )
            ]
            is_match = (
                candidate_shingles
                == windows.shingles[concat_ranges(windows.firsts[window_ids], counts)]
            )
            is_contained = (
                row_sums(is_match, lengths_to_offsets(counts), np.int64)
                >= windows.required[window_ids]
            )
            yield starts[is_contained], window_ids[is_contained]

    def _prefixes(
        self, window_ids: np.ndarray, shingle_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self.windows.shingle_counts[window_ids, None]
        positions = np.arange(counts.max(initial=0))
        frequencies = shingle_freqs.take(
            self.windows.firsts[window_ids, None] + positions, mode="clip"
        )
        rarest_first = np.argsort(
            np.where(positions < counts, frequencies, np.iinfo(np.int64).max),
            axis=1,
            kind="stable",
        )
        in_prefix = positions <= counts - self.windows.required[window_ids, None]
        return window_ids[np.nonzero(in_prefix)[0]], rarest_first[in_prefix]


def expand_in_chunks(
    offsets: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode the given rows of a ragged array into bounded chunks of (positions in `rows`, element indices)."""
    lengths = offsets[rows + 1] - offsets[rows]
    chunk_starts = np.flatnonzero(run_start_mask(np.cumsum(lengths) // _CHUNK_SIZE))
    for positions in np.split(np.arange(len(rows)), chunk_starts)[1:]:
        yield np.repeat(positions, lengths[positions]), concat_ranges(
            offsets[rows[positions]], lengths[positions]
        )
