"""Vectorized Simple-8b word-aligned encoding and decoding of unsigned integers (Anh and Moffat 2010).

Each 64-bit word has a selector in its top four bits and a 60-bit payload, with the first value in the lowest bits.
Selectors 2 to 15 pack from sixty 1-bit values to one 60-bit value. The other two are escape codes:

- 0, run-length encoding: the count is in bits 32 to 59 and the repeated value in bits 0 to 31.
- 1, wide value: holds the top four bits of a value whose low 60 bits are stored in the next word.

Words never span blocks of `BLOCK_SIZE` values, so any range can be decoded independently using the block offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tileloom.llm.arrays import lengths_to_offsets, concat_ranges, find_true_runs

BLOCK_SIZE = 512
RUN, WIDE = 0, 1
# Values per word and bit width per value, indexed by selector.
SELECTOR_COUNTS = np.array([0, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_MASK = (1 << 60) - 1
_SINGLE_VALUE_SELECTOR = 15
_MIN_RUN_LENGTH = 8
_ENCODE_BATCH_SIZE = 512 * BLOCK_SIZE
# Maximum number of values per word, indexed by bit length.
_CAPACITY_BY_WIDTH = SELECTOR_COUNTS[
    np.minimum(
        np.searchsorted(SELECTOR_WIDTHS, np.maximum(np.arange(66), 1)),
        _SINGLE_VALUE_SELECTOR,
    )
].astype(np.uint8)


@dataclass(frozen=True)
class PackedIntegers:
    """A Simple-8b encoded array. `offsets` holds each block's first word index, followed by the total word count."""

    count: int
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> PackedIntegers:
        batches = np.split(
            values, range(_ENCODE_BATCH_SIZE, len(values), _ENCODE_BATCH_SIZE)
        )
        words, words_per_block = map(
            np.concatenate,
            zip(*(_encode(batch.astype(np.uint64)) for batch in batches)),
        )
        return cls(len(values), lengths_to_offsets(words_per_block), words)

    @classmethod
    def parse(cls, buffer: memoryview) -> tuple[PackedIntegers, memoryview]:
        """Deserialize `to_bytes` output without copying. Return the instance and the remaining buffer."""
        count = int.from_bytes(buffer[:8], "little")
        offsets = np.frombuffer(buffer, "<i8", -(-count // BLOCK_SIZE) + 1, 8)
        words = np.frombuffer(buffer, "<u8", offsets[-1], 8 + offsets.nbytes)
        return cls(count, offsets, words), buffer[8 + offsets.nbytes + words.nbytes :]

    def to_bytes(self) -> bytes:
        """Serialize the count, offsets and words as little-endian 64-bit integers."""
        return b"".join(
            [
                np.append(self.count, self.offsets).astype("<i8"),
                self.words.astype("<u8", copy=False),
            ]
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values in `[start, stop)`, reading only the blocks that contain them."""
        stop = self.count if stop is None else stop
        first_block = start // BLOCK_SIZE
        values = _decode(
            self.words[self.offsets[first_block] : self.offsets[-(-stop // BLOCK_SIZE)]]
        )
        return values[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values into words. Return the words and the word count of each block."""
    selectors, counts = _choose_selectors(values)
    # Advance one cursor per block in lockstep, one word per iteration.
    is_word_start = np.zeros(len(values), bool)
    cursors = np.arange(0, len(values), BLOCK_SIZE)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + counts[cursors]
        cursors = cursors[(cursors & (BLOCK_SIZE - 1) != 0) & (cursors < len(values))]
    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = np.empty(len(starts), np.uint64)

    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_idx]
        packed = values[value_offsets] & _PAYLOAD_MASK | selector << 60
        if selector == RUN:
            packed |= counts[value_offsets].astype(np.uint64) << 32
        for slot in range(1, SELECTOR_COUNTS[selector]):
            packed |= values[slot:][value_offsets] << int(
                slot * SELECTOR_WIDTHS[selector]
            )
        words[word_idx] = packed

    wide_idx = np.flatnonzero(values[starts] > _PAYLOAD_MASK)
    words = np.insert(words, wide_idx, values[starts[wide_idx]] >> 60 | WIDE << 60)
    return words, np.bincount(np.concatenate([starts, starts[wide_idx]]) // BLOCK_SIZE)


def _choose_selectors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start position, return the selector that packs the most values and the number it packs."""
    capacity = np.pad(
        _CAPACITY_BY_WIDTH.take(np.frexp(values)[1]), (0, -len(values) % BLOCK_SIZE)
    ).reshape(-1, BLOCK_SIZE)
    lookahead = np.pad(capacity, ((0, 0), (0, SELECTOR_COUNTS.max())))
    selectors = np.full(capacity.shape, _SINGLE_VALUE_SELECTOR, np.uint8)
    for count in range(2, SELECTOR_COUNTS.max() + 1):
        fits = (
            np.minimum(
                capacity, lookahead[:, count - 1 : count - 1 + BLOCK_SIZE], out=capacity
            )
            >= count
        )
        if not fits.any():
            break
        if count in SELECTOR_COUNTS:
            selectors -= fits
    selectors = selectors.ravel()[: len(values)]
    counts = SELECTOR_COUNTS.astype(np.uint16).take(selectors)

    run_starts, run_ends = find_true_runs(values[1:] == values[:-1])
    rle_eligible = (run_ends - run_starts + 1 >= _MIN_RUN_LENGTH) & (
        values[run_starts] >> 32 == 0
    )
    run_starts, lengths = (
        run_starts[rle_eligible],
        (run_ends - run_starts + 1)[rle_eligible],
    )
    positions = concat_ranges(run_starts, lengths)
    remaining = np.minimum(
        np.repeat(run_starts + lengths, lengths) - positions,
        BLOCK_SIZE - positions % BLOCK_SIZE,
    )
    use_rle = remaining > counts[positions]
    selectors[positions[use_rle]], counts[positions[use_rle]] = RUN, remaining[use_rle]
    return selectors, counts


def _decode(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    counts = SELECTOR_COUNTS.take(selectors)
    run_idx = np.flatnonzero(selectors == RUN)
    wide_idx = np.flatnonzero(selectors == WIDE)
    counts[run_idx] = words[run_idx] >> 32
    offsets = lengths_to_offsets(counts)
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        width = int(SELECTOR_WIDTHS[selector])
        packed = words[word_idx]
        value_offsets = offsets[word_idx]
        for slot in range(SELECTOR_COUNTS[selector]):
            values[slot:][value_offsets] = packed >> slot * width & (1 << width) - 1
    values[concat_ranges(offsets[run_idx], counts[run_idx])] = np.repeat(
        words[run_idx] & 0xFFFFFFFF, counts[run_idx]
    )
    values[offsets[wide_idx]] |= words[wide_idx] << 60
    return values
