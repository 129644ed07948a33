"""Content-defined chunking of texts, with cached chunk summaries that map code points to byte offsets.

A rolling gear hash (Xia et al. 2016) sets a chunk boundary wherever its top bits are zero. Boundaries depend only
on nearby bytes, so a passage shared by many documents produces the same chunks regardless of its position, and
each worker processes it once.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tileloom.llm.arrays import mix
from tileloom.llm.texts import BATCH_BYTES, Texts

MIN_CHUNK, MAX_CHUNK = 128, 2048
# A chunk plus its summary takes twice the chunk size, so each worker's cache stays under 70 MB.
MAX_CACHED_CHUNKS = 16384

_WINDOW = 32
_ZERO_BITS = 9
_GEAR_TABLE = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_IS_CODE_POINT_START = bytes(not 0x80 <= byte < 0xC0 for byte in range(256))
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class ChunkSummary(NamedTuple):
    """A chunk's code point count, code point start mask, contains-marker flag, and leading and trailing bytes."""

    code_points: int
    starts: bytes
    marked: bool
    head: bytes
    tail: bytes


@dataclass(frozen=True)
class ChunkIndex:
    """A text's chunk summaries, with byte and code point offsets for each chunk start and the end of the text."""

    summaries: list[ChunkSummary]
    bytes_before: list[int]
    points_before: list[int]
    marked: bool

    @property
    def code_points(self) -> int:
        return self.points_before[-1]

    def byte_offset(self, code_point_offset: int) -> int:
        """Convert a code point offset to a byte offset."""
        chunk_idx = bisect_right(self.points_before, code_point_offset) - 1
        if chunk_idx == len(self.summaries):
            return self.bytes_before[-1]
        starts = np.flatnonzero(np.frombuffer(self.summaries[chunk_idx].starts, bool))
        return self.bytes_before[chunk_idx] + int(
            starts[code_point_offset - self.points_before[chunk_idx]]
        )


class ChunkCache:
    """Indexes texts and searches them for `markers`. Cached summaries are reused only for byte-identical chunks."""

    def __init__(
        self, markers: tuple[str, ...], capacity: int = MAX_CACHED_CHUNKS
    ) -> None:
        encoded = [marker.encode() for marker in markers]
        self._find_marker = re.compile(b"|".join(map(re.escape, encoded))).search
        self._reach = max(map(len, encoded))
        self.summary = lru_cache(capacity)(self._summarise)

    def outlines(self, texts: Texts) -> Iterator[ChunkIndex]:
        for text, bounds in zip(texts.items, chunk_bounds(texts)):
            summaries = [
                self.summary(text[start:end]) for start, end in pairwise(bounds)
            ]
            boundary_bytes = _SEPARATOR.join(
                [left.tail + right.head for left, right in pairwise(summaries)]
            )
            has_marker = any(summary.marked for summary in summaries) or bool(
                self._find_marker(boundary_bytes)
            )
            code_point_offsets = [
                *accumulate((summary.code_points for summary in summaries), initial=0)
            ]
            yield ChunkIndex(summaries, bounds, code_point_offsets, has_marker)

    def _summarise(self, chunk: bytes) -> ChunkSummary:
        start_mask = chunk.translate(_IS_CODE_POINT_START)
        has_marker = bool(self._find_marker(chunk))
        return ChunkSummary(
            start_mask.count(1),
            start_mask,
            has_marker,
            chunk[: self._reach],
            chunk[-self._reach :],
        )


@lru_cache(maxsize=1)
def worker_memo(markers: tuple[str, ...]) -> ChunkCache:
    """Return the chunk cache shared by all tasks in this Python worker."""
    return ChunkCache(markers)


def chunk_bounds(texts: Texts) -> Iterator[list[int]]:
    """Yield the chunk boundaries of each text, starting with 0.

    The minimum chunk size exceeds the hash window, so adjacent texts do not affect the boundaries.
    """
    candidates = [*_candidate_boundaries(texts.raw), len(texts.raw) + MAX_CHUNK]
    for text_offset, text in zip(texts.offsets.tolist(), texts.items):
        bounds = [0]
        while (start := bounds[-1]) < len(text):
            end = (
                candidates[bisect_left(candidates, text_offset + start + MIN_CHUNK)]
                - text_offset
            )
            bounds.append(min(end, start + MAX_CHUNK, len(text)))
        yield bounds


def _candidate_boundaries(content: bytes) -> Iterator[int]:
    """Yield the offsets where the top bits of the rolling hash are zero.

    Window hashes are computed in five doubling steps. Batching bounds memory use for long texts.
    """
    for start in range(0, len(content), BATCH_BYTES):
        lookback = min(start, _WINDOW)
        hashes = _GEAR_TABLE.take(
            np.frombuffer(content[start - lookback : start + BATCH_BYTES], np.uint8)
        )
        width = 1
        while width < _WINDOW:
            hashes[width:] += hashes[:-width] << width
            width *= 2
        yield from (
            np.flatnonzero(hashes[lookback:] < 1 << 32 - _ZERO_BITS) + start + 1
        ).tolist()
