"""Read and write 8-bit and 16-bit TIFF and BigTIFF files stored in strips or tiles.

The readers accept bytes or any object that supports `len` and bytes-like slicing.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np

from tileloom.kernels import compression
from tileloom.kernels.raster import PlacedImage

SIGNATURES = (b"II*\0", b"MM\0*")
ALL_SIGNATURES = (*SIGNATURES, b"II+\0", b"MM\0+")

# Tag numbers from the TIFF and GeoTIFF standards.
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
CHANNELS = 277
STRIP_ROWS = 278
STRIP_BYTES = 279
PLANAR = 284
PREDICTOR = 317
PALETTE = 320
TILE_WIDTH = 322
TILE_HEIGHT = 323
TILE_OFFSETS = 324
TILE_BYTES = 325
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
KEY_DIRECTORY = 34735
KEY_NUMBERS = 34736
KEY_TEXTS = 34737
GEOTIFF_TAGS = (PIXEL_SCALE, TIE_POINT, KEY_DIRECTORY, KEY_NUMBERS, KEY_TEXTS)
# Images rotated relative to the map axes use this matrix instead of a pixel scale and a tie point.
MODEL_TRANSFORMATION = 34264

# `struct` format codes for the field types BYTE, ASCII, SHORT, LONG, FLOAT, DOUBLE and LONG8.
_TYPE_CODES = {1: "B", 2: "B", 3: "H", 4: "I", 11: "f", 12: "d", 16: "Q"}
_SHORT, _LONG = 3, 4
_RAW = 1
_LZW = 5
_DEFLATE = 8
_PACK_BITS = 32773
_OLD_DEFLATE = 32946
_DECODERS = {
    _RAW: compression.uncompressed,
    _LZW: compression.unpack_lzw,
    _DEFLATE: compression.inflate,
    _PACK_BITS: compression.unpack_bits,
    _OLD_DEFLATE: compression.inflate,
}
_WHITE_IS_ZERO, _BLACK_IS_ZERO, _RGB, _INDEXED = range(4)
_COMPRESSION_LEVEL = 1
_BAND_ROWS, _BAND_BYTES = 256, 32 << 20

Field = tuple[int, int, Sequence[float]]
Tags = dict[int, Sequence[int]]


class Segment(NamedTuple):
    """An independently decodable row range of a strip or tile, with its byte range in the file."""

    top: int
    left: int
    rows: int
    start: int
    stop: int


class Layout:
    """Storage layout and encoding of the first image in a file. Raises if any pixel data is missing."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._tags = _tags(content)
        if not _is_natively_supported(self._tags):
            raise ValueError("unsupported kind of TIFF")
        self.height, self.width = self._first(HEIGHT, 0), self._first(WIDTH, 0)
        self._channels = self._first(CHANNELS, 1)
        # Treat a strip as a tile that spans the full image width.
        self.piece_width = self._first(TILE_WIDTH, self.width)
        self._piece_height = self._first(
            TILE_HEIGHT, self._first(STRIP_ROWS, self.height)
        )
        self._sample = np.dtype(f"{_byte_order(content)}u{self._first(BITS, 8) // 8}")
        self._line_bytes = self.piece_width * self._channels * self._sample.itemsize
        if not (
            0 < self.height < 2**31
            and 0 < self.width < 2**31
            and self._line_bytes
            and self._piece_height
        ):
            raise ValueError("impossible size")
        self._across = -(-self.width // self.piece_width)
        num_tiles = self._across * -(-self.height // self._piece_height)
        self._starts, sizes = (
            np.array(values[:num_tiles], np.int64) for values in _pieces(self._tags)
        )
        if (
            min(len(self._starts), len(sizes)) < num_tiles
            or (self._starts > len(content) - sizes).any()
            or 0 in sizes
        ):
            raise ValueError("the pixel data is cut off")
        self._stops = self._starts + sizes

    def pieces(self, start: int = 0, stop: float = float("inf")) -> Iterator[Segment]:
        """Yield the segments that start in a byte range. Uncompressed strips are split, as their rows are seekable."""
        for index in np.flatnonzero(
            (self._stops > start) & (self._starts < stop)
        ).tolist():
            top = index // self._across * self._piece_height
            left = index % self._across * self.piece_width
            tile_start = int(self._starts[index])
            tile_stop = int(self._stops[index])
            step = num_rows = min(self._piece_height, self.height - top)
            if (
                self._first(COMPRESSION, _RAW) == _RAW
                and self._across == 1
                and tile_stop - tile_start >= num_rows * self._line_bytes
            ):
                step = _BAND_ROWS
            for row in range(0, num_rows, step):
                if start <= (offset := tile_start + row * self._line_bytes) < stop:
                    yield Segment(
                        top + row, left, min(step, num_rows - row), offset, tile_stop
                    )

    def read(
        self, segment: Segment, row_alignment: int = _BAND_ROWS
    ) -> Iterator[PlacedImage]:
        """Decode a segment, cropped to the image, into bounded-size bands that never cross a multiple of `row_alignment`."""
        decoded = _DECODERS[self._first(COMPRESSION, _RAW)](
            self._content, segment.start, segment.stop
        )
        buffer = bytearray()
        top = segment.top
        bottom = segment.top + segment.rows
        while top < bottom:
            num_rows = min(
                bottom - top,
                row_alignment - top % row_alignment,
                _BAND_BYTES // self._line_bytes + 1,
            )
            size = num_rows * self._line_bytes
            while len(buffer) < size:
                if (chunk := next(decoded, None)) is None:
                    raise ValueError("the pixel data ends too soon")
                buffer += chunk
            samples = np.frombuffer(buffer[:size], self._sample).reshape(
                num_rows, self.piece_width, self._channels
            )
            del buffer[:size]
            yield top, segment.left, self._colours(
                samples[:, : self.width - segment.left]
            )
            top += num_rows
        # Advance the decoder once more so that it can verify its checksum.
        next(decoded, None)

    def _colours(self, samples: np.ndarray) -> np.ndarray:
        samples = samples.astype(self._sample.newbyteorder("="), copy=False)
        if self._first(PREDICTOR, 1) == 2:
            samples = samples.cumsum(axis=1, dtype=samples.dtype)
        photometric = self._first(PHOTOMETRIC, _BLACK_IS_ZERO)
        if photometric == _INDEXED:
            return (np.reshape(self._tags[PALETTE], (3, -1)).T >> 8).astype(np.uint8)[
                samples[:, :, 0]
            ]
        return ~samples if photometric == _WHITE_IS_ZERO else samples

    def _first(self, tag: int, default: int) -> int:
        return self._tags.get(tag, (default,))[0]


def read_fields(content: bytes) -> Iterator[Field]:
    """Yield (tag, type, values) entries from the first image file directory (IFD)."""
    byte_order = _byte_order(content)
    offset_format, count_format = (
        ("I", "H") if content[:4] in SIGNATURES else ("Q", "Q")
    )
    offset_size = struct.calcsize(offset_format)

    def unpack(fmt: str, offset: int) -> tuple:
        layout = struct.Struct(byte_order + fmt)
        if offset + layout.size > len(content):
            raise ValueError("the directory is cut off")
        return layout.unpack(content[offset : offset + layout.size])

    (ifd_offset,) = unpack(offset_format, offset_size)
    (count,) = unpack(count_format, ifd_offset)
    if count >> 16:
        raise ValueError("the directory has more entries than there are tags")
    entries_start = ifd_offset + struct.calcsize(count_format)
    entry_size = 4 + 2 * offset_size
    entries = {
        offset: unpack(f"HH2{offset_format}", offset)
        for offset in range(
            entries_start, entries_start + entry_size * count, entry_size
        )
    }
    for offset, (tag, field_type, count, value_offset) in entries.items():
        if field_type in _TYPE_CODES:
            fmt = f"{count}{_TYPE_CODES[field_type]}"
            yield tag, field_type, unpack(
                fmt,
                (
                    offset + 4 + offset_size
                    if struct.calcsize(fmt) <= offset_size
                    else value_offset
                ),
            )


def bands(content: bytes) -> Iterator[np.ndarray]:
    layout = Layout(content)
    for _, row_segments in groupby(layout.pieces(), lambda segment: segment.top):
        for patches in zip(*map(layout.read, row_segments), strict=True):
            yield (
                np.hstack([samples for _, _, samples in patches])
                if len(patches) > 1
                else patches[0][2]
            )


def is_foreign(content: bytes) -> bool:
    """Return whether the file is complete and requires Spark's image data source.

    Greyscale images deeper than 8 bits are excluded because that source cannot handle them.
    """
    tags = _tags(content)
    if _is_natively_supported(tags) or (
        max(tags.get(BITS, (1,))) > 8 and tags.get(PHOTOMETRIC) != (_RGB,)
    ):
        return False
    return all(
        offset + size <= len(content)
        for offset, size in zip(*_pieces(tags), strict=True)
    )


def encode(
    image_bands: Iterable[np.ndarray],
    shape: tuple[int, int, int],
    extra: Iterable[Field] = (),
) -> Iterator[bytes]:
    """Encode a Deflate-compressed RGB TIFF with one strip per band. All bands but the last must have the same height."""
    height, width, _ = shape
    strips, strip_rows = [], 0
    for band in image_bands:
        strips.append(zlib.compress(band.tobytes(), _COMPRESSION_LEVEL))
        strip_rows = max(strip_rows, len(band))
    sizes = [len(strip) for strip in strips]
    encoding_fields = [
        (BITS, _SHORT, [8, 8, 8]),
        (COMPRESSION, _SHORT, [_DEFLATE]),
        (PHOTOMETRIC, _SHORT, [_RGB]),
    ]
    return _file(
        strips, sizes, strip_rows, (height, width, 3), [*encoding_fields, *extra]
    )


def encode_grey16(
    image_bands: Iterable[np.ndarray], shape: tuple[int, int, int]
) -> Iterator[bytes]:
    """Encode an uncompressed 16-bit greyscale TIFF. The shape determines the layout, so bands need no buffering."""
    height, width, _ = shape
    sizes = [
        2 * width * min(_BAND_ROWS, height - top)
        for top in range(0, height, _BAND_ROWS)
    ]
    encoding_fields = [
        (BITS, _SHORT, [16]),
        (COMPRESSION, _SHORT, [_RAW]),
        (PHOTOMETRIC, _SHORT, [_BLACK_IS_ZERO]),
    ]
    return _file(
        (band.astype("<u2").tobytes() for band in image_bands),
        sizes,
        _BAND_ROWS,
        shape,
        encoding_fields,
    )


def _file(
    data: Iterable[bytes],
    strip_sizes: list[int],
    strip_rows: int,
    shape: tuple[int, int, int],
    extra_fields: list[Field],
) -> Iterator[bytes]:
    height, width, channels = shape
    *offsets, end = accumulate(strip_sizes, initial=8)
    layout_fields = [
        (WIDTH, _LONG, [width]),
        (HEIGHT, _LONG, [height]),
        (STRIP_OFFSETS, _LONG, offsets),
        (CHANNELS, _SHORT, [channels]),
        (STRIP_ROWS, _LONG, [strip_rows]),
        (STRIP_BYTES, _LONG, strip_sizes),
        (PLANAR, _SHORT, [1]),
    ]
    yield SIGNATURES[0] + struct.pack("<I", end + end % 2)
    yield from data
    yield bytes(end % 2) + _encode_directory(
        sorted([*layout_fields, *extra_fields], key=lambda field: field[0]),
        end + end % 2,
    )


def _byte_order(content: bytes) -> str:
    if content[:4] not in ALL_SIGNATURES:
        raise ValueError("not a TIFF file")
    return "<" if content[:2] == b"II" else ">"


def _tags(content: bytes) -> Tags:
    return {tag: values for tag, _, values in reversed([*read_fields(content)])}


def _is_natively_supported(tags: Tags) -> bool:
    channels, planar, codec, photometric, sample_format = (
        tags.get(tag, (1,))[0]
        for tag in (CHANNELS, PLANAR, COMPRESSION, PHOTOMETRIC, SAMPLE_FORMAT)
    )
    unsigned = set(tags.get(BITS, ())) == {8} or (
        set(tags.get(BITS, ())) == {16} and sample_format == 1
    )
    return (
        unsigned
        and 1 in (channels, planar)
        and codec in _DECODERS
        and photometric <= _INDEXED
    )


def _pieces(tags: Tags) -> tuple[Sequence[int], Sequence[int]]:
    """Return the offsets and byte counts of the tiles or strips."""
    return (
        tags.get(TILE_OFFSETS) or tags[STRIP_OFFSETS],
        tags.get(TILE_BYTES) or tags[STRIP_BYTES],
    )


def _encode_directory(entries: list[Field], ifd_offset: int) -> bytes:
    table = struct.pack("<H", len(entries))
    overflow = b""
    for tag, field_type, values in entries:
        data = struct.pack(f"<{len(values)}{_TYPE_CODES[field_type]}", *values)
        if len(data) > 4:
            offset = ifd_offset + 2 + 12 * len(entries) + 4 + len(overflow)
            overflow += data + bytes(len(data) % 2)
            data = struct.pack("<I", offset)
        table += struct.pack("<HHI4s", tag, field_type, len(values), data)
    return table + bytes(4) + overflow
