"""Streaming decompressors for TIFF 6.0, so that a strip never has to fit in memory.

Each function takes an object that can be sliced like bytes, and the byte range of one strip or tile.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

_CHUNK_BYTES = 1 << 20

# The two LZW control codes, and the bit width and end offset of each code after a table reset.
_CLEAR, _END = 256, 257
_LZW_INITIAL_TABLE = [bytes([value]) for value in range(256)] + [b"", b""]
_LZW_CODE_WIDTHS = np.array(
    [min(size.bit_length(), 12) for size in range(len(_LZW_INITIAL_TABLE), 5120)]
)
_LZW_CODE_ENDS = _LZW_CODE_WIDTHS.cumsum()


def uncompressed(content: bytes, start: int, stop: int) -> Iterator[bytes]:
    for offset in range(start, stop, _CHUNK_BYTES):
        yield content[offset : min(offset + _CHUNK_BYTES, stop)]


def inflate(content: bytes, start: int, stop: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for chunk in uncompressed(content, start, stop):
        while output := decompressor.decompress(chunk, _CHUNK_BYTES):
            yield output
            chunk = decompressor.unconsumed_tail


def unpack_bits(content: bytes, start: int, stop: int) -> Iterator[bytes]:
    while start < stop:
        chunk = content[start : min(start + (1 << 16) + 128, stop)]
        offset = 0
        runs = []
        while offset < min(len(chunk), 1 << 16):
            if (header := chunk[offset]) < 128:
                runs.append(chunk[offset + 1 : offset + header + 2])
                offset += header + 1
            elif header > 128:
                runs.append(chunk[offset + 1 : offset + 2] * (257 - header))
                offset += 1
            offset += 1
        start += offset
        yield b"".join(runs)


def unpack_lzw(content: bytes, start: int, stop: int) -> Iterator[bytes]:
    for codes in _lzw_codes(content, start, stop):
        if (codes > _END + np.arange(len(codes))).any():
            raise ValueError("an LZW code is not in the table")
        table, (first_code, *remaining_codes) = (
            _LZW_INITIAL_TABLE.copy(),
            codes.tolist(),
        )
        decoded = [previous := table[first_code]]
        for code in remaining_codes:
            table.append(
                previous + (table[code] if code < len(table) else previous)[:1]
            )
            decoded.append(previous := table[code])
        yield b"".join(decoded)


def _lzw_codes(content: bytes, start: int, stop: int) -> Iterator[np.ndarray]:
    """Yield the codes between table resets. Code widths are known in advance, so extraction is vectorised."""
    bit_offset = 8 * start
    while True:
        count = _LZW_CODE_ENDS.searchsorted(8 * stop - bit_offset, "right")
        ends = _LZW_CODE_ENDS[:count] + bit_offset % 8
        chunk = content[
            bit_offset
            // 8 : min(bit_offset // 8 + int(_LZW_CODE_ENDS[-1]) // 8 + 2, stop)
        ]
        octets = np.frombuffer(bytes(2) + chunk, np.uint8).astype(np.int64)
        windows = octets[:-2] << 16 | octets[1:-1] << 8 | octets[2:]
        codes = (
            windows[(ends - 1) // 8] >> -ends % 8 & (1 << _LZW_CODE_WIDTHS[:count]) - 1
        )
        codes = np.append(codes, _END)
        control_index = int(np.argmax((codes == _CLEAR) | (codes == _END)))
        if control_index:
            yield codes[:control_index]
        if codes[control_index] == _END:
            return
        bit_offset += int(_LZW_CODE_ENDS[control_index])
