"""Read and write 8-bit and 16-bit PNG files."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import as_strided

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each colour type: greyscale, RGB, palette, greyscale with alpha and RGBA.
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
# (first row, first column, row step, column step) for each of the seven interlacing passes.
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
_HEADER = struct.Struct(">16xIIBBxxB")
_BAND_ROWS = 256
_READ_BUFFER_BYTES = 1 << 20
_COMPRESSION_LEVEL = 1


def bands(content: bytes) -> Iterator[np.ndarray]:
    """Decode a PNG into row bands. Interlaced images are fully buffered, as no band is complete until the last passes."""
    width, height, _, _, interlaced = _HEADER.unpack_from(content)
    if not interlaced:
        yield from (samples for _, samples in _unfiltered_bands(content))
    elif pass_bands := list(_unfiltered_bands(content)):
        image = np.empty_like(
            pass_bands[0][1],
            shape=(height, width, pass_bands[0][1].shape[2]),
            order="C",
        )
        while pass_bands:
            slices, samples = pass_bands.pop()
            image[slices] = samples
        yield from (
            image[top : top + _BAND_ROWS] for top in range(0, height, _BAND_ROWS)
        )


def filtered_bands(
    content: bytes,
) -> Iterator[tuple[tuple[slice, slice], np.ndarray, np.ndarray]]:
    """Yield each band's image slices, row filter types and filtered bytes. If this succeeds, the file is decodable."""
    width, height, bit_depth, colour_type, interlaced = _HEADER.unpack_from(content)
    if (
        needs_image_source(content)
        or colour_type not in _CHANNELS_BY_COLOUR_TYPE
        or (_read_palette(content) is not None and bit_depth != 8)
    ):
        raise ValueError("unsupported kind of PNG")
    blocks = _iter_chunk_data(content, b"IDAT")
    decompressor = zlib.decompressobj()

    def inflate(size: int) -> bytearray:
        raw = bytearray(decompressor.decompress(decompressor.unconsumed_tail, size))
        while len(raw) < size and (block := next(blocks, None)):
            raw += decompressor.decompress(block, size - len(raw))
        return raw

    for first_row, first_column, row_step, column_step in (
        _ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]
    ):
        num_columns = len(range(first_column, width, column_step))
        scanline_bytes = (
            1 + num_columns * _CHANNELS_BY_COLOUR_TYPE[colour_type] * bit_depth // 8
        )
        for top in range(
            first_row, height if num_columns else 0, row_step * _BAND_ROWS
        ):
            num_rows = min(_BAND_ROWS, len(range(top, height, row_step)))
            scanlines = np.frombuffer(
                inflate(num_rows * scanline_bytes), np.uint8
            ).reshape(num_rows, scanline_bytes)
            if scanlines[:, 0].max() > _PAETH:
                raise ValueError("unknown row filter")
            slices = slice(top, top + num_rows * row_step, row_step), slice(
                first_column, None, column_step
            )
            yield slices, scanlines[:, 0], scanlines[:, 1:].reshape(
                num_rows, num_columns, -1
            )
    if not inflate(1) and not decompressor.eof:
        raise ValueError("the pixel data is cut off")


def needs_image_source(content: bytes) -> bool:
    """Return whether the file's bit depth requires Spark's image data source."""
    return _HEADER.unpack_from(content)[2] not in (8, 16)


def encode(
    image_bands: Iterable[np.ndarray], shape: tuple[int, int, int], bits: int = 8
) -> Iterator[bytes]:
    """Encode a greyscale or RGB PNG, streaming the output band by band."""
    height, width, channels = shape
    yield SIGNATURE + _encode_chunk(
        b"IHDR",
        struct.pack(
            ">IIBBBBB", width, height, bits, 0 if channels == 1 else 2, 0, 0, 0
        ),
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL)
    pixel_bytes = channels * bits // 8
    for band in image_bands:
        samples = (
            np.ascontiguousarray(band, f">u{bits // 8}")
            .reshape(len(band), -1)
            .view(np.uint8)
        )
        scanlines = np.empty((len(band), 1 + width * pixel_bytes), np.uint8)
        scanlines[:, 0] = _SUB
        scanlines[:, 1 : 1 + pixel_bytes] = samples[:, :pixel_bytes]
        np.subtract(
            samples[:, pixel_bytes:],
            samples[:, :-pixel_bytes],
            out=scanlines[:, 1 + pixel_bytes :],
        )
        if data := compressor.compress(scanlines):
            yield _encode_chunk(b"IDAT", data)
    yield _encode_chunk(b"IDAT", compressor.flush()) + _encode_chunk(b"IEND", b"")


def _unfiltered_bands(
    content: bytes,
) -> Iterator[tuple[tuple[slice, slice], np.ndarray]]:
    bit_depth = _HEADER.unpack_from(content)[2]
    palette = _read_palette(content)
    above = None
    previous_pass = None
    for (rows, columns), filters, filtered in filtered_bands(content):
        band = filtered.copy()
        unfilter = (
            _unfilter_by_diagonals if filters.max() >= _AVERAGE else _unfilter_by_rows
        )
        unfilter(
            band, filters, above if columns == previous_pass else np.zeros_like(band[0])
        )
        above, previous_pass = band[-1], columns
        if palette is not None:
            band = palette.take(band[:, :, 0], axis=0)
        yield (rows, columns), (
            band.view(">u2").astype(np.uint16) if bit_depth == 16 else band
        )


def _read_palette(content: bytes) -> np.ndarray | None:
    if _HEADER.unpack_from(content)[3] != 3:
        return None
    (entries,) = _iter_chunk_data(content, b"PLTE")
    return np.frombuffer(bytes(entries).ljust(768, b"\0"), np.uint8).reshape(256, 3)


def _iter_chunk_data(content: bytes, target_kind: bytes) -> Iterator[memoryview]:
    offset = len(SIGNATURE)
    while offset + 8 <= len(content):
        size, kind = struct.unpack_from(">I4s", content, offset)
        if kind == target_kind:
            body = memoryview(content)[offset + 8 : offset + 8 + size]
            yield from (
                body[start : start + _READ_BUFFER_BYTES]
                for start in range(0, len(body), _READ_BUFFER_BYTES)
            )
        offset += size + 12


def _encode_chunk(kind: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I4s", len(body), kind)
        + body
        + struct.pack(">I", zlib.crc32(body, zlib.crc32(kind)))
    )


def _unfilter_by_rows(band: np.ndarray, filters: np.ndarray, above: np.ndarray) -> None:
    band[filters == _SUB] = band[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(filters == _UP):
        band[row] += band[row - 1] if row else above


def _unfilter_by_diagonals(
    band: np.ndarray, filters: np.ndarray, above: np.ndarray
) -> None:
    """Reverse filters that depend on the left, upper and upper-left pixels, vectorised over each anti-diagonal."""
    height, width, channels = band.shape
    band[filters == _NONE, 1:] = np.diff(band[filters == _NONE], axis=1)
    table_offsets = (
        (np.maximum(filters, _SUB).astype(np.int32) - _SUB) * 511 * 511 + 255 * 512
    ).repeat(channels)

    diagonals = np.zeros((height + width + 1, (height + 1) * channels), np.int32)
    stride, item_size = diagonals.strides
    image_view = as_strided(
        diagonals[1:],
        (height + 1, width, channels),
        (stride + channels * item_size, stride, item_size),
    )
    image_view[0], image_view[1:] = above, band
    predictions = _predictor_table()
    for diagonal in range(height + width - 1):
        start = max(0, diagonal - width + 1) * channels
        stop = min(height, diagonal + 1) * channels
        upper_left = diagonals[diagonal, start:stop]
        up = diagonals[diagonal + 1, start:stop]
        left = diagonals[diagonal + 1, start + channels : stop + channels]
        current = diagonals[diagonal + 2, start + channels : stop + channels]
        current += upper_left + predictions.take(
            (left - upper_left) * 511 + (up - upper_left) + table_offsets[start:stop]
        )
        current &= 255
    band[:] = image_view[1:]


@cache
def _predictor_table() -> np.ndarray:
    """Build a lookup table of Sub, Up, Average and Paeth predictions, indexed by the left and upper samples.

    All values are relative to the upper-left sample.
    """
    left, up = np.mgrid[-255:256, -255:256].astype(np.int32)
    up_or_upper_left = np.where(abs(left) <= abs(left + up), up, 0)
    paeth = np.where(
        abs(up) <= np.minimum(abs(left), abs(left + up)), left, up_or_upper_left
    )
    return np.stack([left, up, (left + up) >> 1, paeth]).ravel()
