"""Bit-plane encoding of integer vectors: plane b holds bit b of each component, packed into 64-bit words.

Values use two's complement, so the last plane has a negative weight and can be repeated (sign extension). A dot
product is then an exact weighted sum of the population counts of ANDed planes (Umuroglu and Jahre 2017).
Plane arrays have shape (vectors, planes, words).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tileloom.llm.arrays import lengths_to_offsets, row_sums

WORD_BITS = 64


def word_count(dimensions: int) -> int:
    return -(-dimensions // WORD_BITS)


def to_planes(vectors: np.ndarray) -> np.ndarray:
    """Encode integer vectors using as many bit planes as the widest value needs. The last word is zero-padded."""
    vectors = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % WORD_BITS)])
    num_planes = int((vectors ^ (vectors >> 63)).max(initial=0)).bit_length() + 1
    planes = [
        np.packbits(vectors >> bit & 1 == 1, 1, bitorder="little")
        for bit in range(num_planes)
    ]
    return np.stack(planes, axis=1).view("<u8")


def from_planes(planes: np.ndarray) -> np.ndarray:
    return _weights(planes, np.int64) @ _unpack_bits(planes)


def dot_products(planes: np.ndarray, query_planes: np.ndarray) -> np.ndarray:
    """Return the dot product matrix of a few query vectors (rows) against the many vectors in `planes` (columns)."""
    dtype = _overflow_safe_dtype(planes, query_planes)
    totals = np.zeros((len(query_planes), planes.shape[1], len(planes)), dtype)
    for words_by_plane, query_words_by_plane in zip(
        np.ascontiguousarray(planes.T), query_planes.T
    ):
        for query_words, weight in zip(
            query_words_by_plane, _weights(query_planes, dtype)
        ):
            totals += np.multiply(
                np.bitwise_count(words_by_plane & query_words[:, None, None]),
                weight,
                dtype=dtype,
            )
    return (totals * _weights(planes, dtype)[:, None]).sum(axis=1)


def squared_norms(planes: np.ndarray) -> np.ndarray:
    weights = _weights(planes, _overflow_safe_dtype(planes))
    return (
        np.bitwise_count(planes[:, :, None] & planes[:, None])
        .sum(axis=3)
        .astype(weights.dtype)
        @ weights
        @ weights
    )


def group_sums(
    planes: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the vectors in each group by counting the set bits at each position."""
    bits = _unpack_bits(planes[np.argsort(group_ids)]).reshape(len(planes), -1)
    bit_counts = row_sums(
        bits.T,
        lengths_to_offsets(np.bincount(group_ids, minlength=num_groups)),
        np.int32,
    ).T
    return _weights(planes, _overflow_safe_dtype(planes)) @ bit_counts.reshape(
        num_groups, planes.shape[1], -1
    )


def to_column(planes: np.ndarray) -> pa.Array:
    """Serialise vectors to an Arrow binary column, dropping redundant sign-extension planes.

    Equal vectors produce identical bytes regardless of their batch.
    """
    is_significant = np.ones(planes.shape[:2], bool)
    is_significant[:, :0:-1] = np.logical_or.accumulate(
        (planes != planes[:, -1:]).any(axis=2)[:, -2::-1], axis=1
    )
    offsets = pa.py_buffer(
        8
        * planes.shape[2]
        * lengths_to_offsets(is_significant.sum(axis=1)).astype(np.int32)
    )
    return pa.Array.from_buffers(
        pa.binary(), len(planes), [None, offsets, pa.py_buffer(planes[is_significant])]
    )


def from_column(column: pa.Array, words_per_plane: int = 1) -> np.ndarray:
    """Deserialise a non-empty column produced by `to_column` back into bit planes."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset) // (
        8 * words_per_plane
    )
    plane_indices = np.minimum(
        offsets[:-1, None] + np.arange(np.diff(offsets).max()), offsets[1:, None] - 1
    )
    return np.frombuffer(data, "<u8", offsets[-1] * words_per_plane).reshape(
        -1, words_per_plane
    )[plane_indices]


def _unpack_bits(planes: np.ndarray) -> np.ndarray:
    return np.unpackbits(planes.view(np.uint8), 2, bitorder="little")


def _weights(planes: np.ndarray, dtype: type) -> np.ndarray:
    sign_bit = planes.shape[1] - 1
    return np.array([*(1 << bit for bit in range(sign_bit)), -(1 << sign_bit)], dtype)


def _overflow_safe_dtype(*all_planes: np.ndarray) -> type:
    """Return int64, or fall back to Python integers (object dtype) if a squared distance could overflow 64 bits."""
    max_squared_distance = max(
        WORD_BITS * planes.shape[2] * 4 ** planes.shape[1] for planes in all_planes
    )
    return np.int64 if max_squared_distance <= 2**62 else object
