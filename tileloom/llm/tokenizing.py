"""Tokenization with the `tokenizers` library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, models, pre_tokenizers

from tileloom.llm.arrays import mix, lengths_to_offsets, concat_ranges
from tileloom.llm.texts import Texts

# Each worker caches a million pieces of up to 23 bytes and 12 token ids, using about 50 MB.
_SLOT_BITS = 20
_KEY_BYTES = 24
_MAX_IDS_PER_SLOT = 12
_PIECES_PER_CALL = 256

# A flat array of values, the start offset of each row, and the length of each row.
RaggedArray = tuple[np.ndarray, np.ndarray, np.ndarray]


class _PieceCache:
    """A fixed-size, direct-mapped cache of token ids for short pieces. A hash collision evicts the old entry."""

    def __init__(self, id_dtype: np.dtype) -> None:
        self._keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._counts = np.zeros(1 << _SLOT_BITS, np.uint8)
        self._ids = np.zeros((1 << _SLOT_BITS, _MAX_IDS_PER_SLOT), id_dtype)

    def look_up(
        self,
        pieces: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> RaggedArray:
        """Return each piece's token ids. Cache misses are passed to `encode`, which returns ids and their offsets."""
        lengths = pc.binary_length(pieces).to_numpy()
        keys = _keys(pieces, lengths)
        slots = (
            reduce(lambda acc, lane: mix(acc + lane), keys.T, 0) >> (64 - _SLOT_BITS)
        ).view(np.int64)
        misses = np.flatnonzero((self._keys.take(slots, axis=0) != keys).any(axis=1))
        new_ids, new_offsets = encode(pieces.take(misses))

        ids = np.concatenate([self._ids.take(slots, axis=0).ravel(), new_ids])
        starts = _MAX_IDS_PER_SLOT * np.arange(len(slots))
        counts = self._counts.take(slots).astype(np.int64)
        starts[misses], counts[misses] = _MAX_IDS_PER_SLOT * len(slots) + new_offsets[
            :-1
        ], np.diff(new_offsets)

        cacheable = misses[
            (lengths[misses] < _KEY_BYTES) & (counts[misses] <= _MAX_IDS_PER_SLOT)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        cacheable = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[cacheable],
            counts[cacheable],
        )
        self._ids[target_slots] = ids.take(
            starts[cacheable, None] + np.arange(_MAX_IDS_PER_SLOT), mode="clip"
        )
        return ids, starts, counts


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Plain byte-level BPE never merges across word boundaries, so texts are split there and each piece's ids are
    cached, which is several times faster. All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memory = _PieceCache(np.min_scalar_type(len(self._token_bytes)))

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the token count per text.

        Invalid UTF-8 is replaced with U+FFFD.
        """
        strings = [item.decode(errors="replace") for item in texts.items]
        if self._by_pieces:
            ids, ends = self._encode_by_pieces(
                Texts([string.encode() for string in strings])
            )
            ids[ends - 1] = end_id
            return ids, np.diff(ends, prepend=0)
        encoded = [
            [*self._tokenizer.encode(string, add_special_tokens=False).ids, end_id]
            for string in strings
        ]
        return np.concatenate(encoded).astype("<u4"), np.array(
            [len(ids) for ids in encoded]
        )

    def _encode_by_pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts through the piece cache and return the token ids and each text's end offset.

        The newline after each text is a separate piece, whose single id is a placeholder for the end id.
        """
        piece_offsets = _find_piece_offsets(texts)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(texts.raw)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        ids, starts, counts = self._memory.look_up(pieces.dictionary, self._encode_each)
        starts, counts = (
            values.take(pieces.indices.to_numpy()) for values in (starts, counts)
        )
        return (
            ids.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts)[
                np.searchsorted(piece_offsets, texts.offsets[1:])
            ],
        )

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces independently in batched calls, recovering each piece's offset from the token lengths."""
        words = pieces.to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = words[start : start + _PIECES_PER_CALL]
            token_ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, "<u4")
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), piece_offsets
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _keys(pieces: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Build each piece's cache key: its zero-padded bytes, with its length in the last byte."""
    content = np.pad(np.frombuffer(pieces.buffers()[2], np.uint8), (0, _KEY_BYTES))
    sizes = np.minimum(lengths, _KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(content, _KEY_BYTES)[lengths_to_offsets(lengths)[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(symbol) is not None for symbol in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch(r"[\w<>|\[\]/]+", token.content, re.ASCII)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_piece_offsets(texts: Texts) -> np.ndarray:
    """Return offsets where the byte-level regex is guaranteed to split: before a space or newline that follows a
    non-whitespace character, and before punctuation that follows a Latin letter."""
    is_non_space = texts.matches(rb"[!-~]").copy()
    is_non_space[1:] |= texts.matches(rb"[\xC3-\xDF]")[:-1]
    is_non_space[2:] |= texts.matches(rb"[\xE0\xE4-\xEF]")[:-2]
    is_letter = texts.matches(rb"[A-Za-z]").copy()
    is_letter[1:] |= texts.matches(rb"\xC3")[:-1] & texts.matches(rb"[^\x97\xB7]")[1:]

    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] & texts.matches(rb"[ \n]")[1:]
        | is_letter[:-1] & texts.matches(rb"[.,;:!?#$%&*)]")[1:]
    )
    is_boundary[texts.offsets] = is_boundary[texts.offsets[1:] - 1] = True
    return np.flatnonzero(is_boundary)
