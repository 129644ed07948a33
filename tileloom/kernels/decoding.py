"""Decode basic PNG, TIFF and BMP files to RGB samples, one band of rows at a time.

The format is detected from the content, never the file name. `tileloom.operators.inspection` handles other encodings.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from tileloom.kernels import jpeg, png, tiff
from tileloom.kernels.raster import to_rgb

# Images with more samples than this are streamed instead of fully buffered in memory.
MAX_BUFFERED_SAMPLES = 32 << 20

# Exceptions raised by out-of-bounds reads or invalid field values in a corrupt file.
DECODE_ERRORS = (
    ValueError,
    LookupError,
    ArithmeticError,
    TypeError,
    struct.error,
    zlib.error,
)


def open_image(
    content: bytes, held_samples: int = MAX_BUFFERED_SAMPLES
) -> Iterable[np.ndarray] | None:
    """Return the image as full-width RGB bands from top to bottom, or None if it cannot be fully decoded.

    Large images are validated in full first, then decoded lazily as their bands are consumed.
    """
    bands = map(to_rgb, iter_sample_bands(content))
    buffered_bands = []
    sample_count = 0
    try:
        for band in bands:
            buffered_bands.append(band)
            sample_count += band.size
            if sample_count > held_samples:
                return chain(buffered_bands, bands) if is_decodable(content) else None
    except DECODE_ERRORS:
        return None
    return buffered_bands if sample_count else None


def decode_rgb(content: bytes) -> np.ndarray | None:
    """Decode the full image to a (height, width, 3) byte array, or return None on failure."""
    bands = open_image(content)
    return None if bands is None else np.concatenate(list(bands))


def is_decodable(content: bytes) -> bool:
    """Check whether the file decodes to a non-empty image. For PNG, this skips the expensive unfiltering step."""
    is_png = content.startswith(png.SIGNATURE)
    bands = (
        (samples for _, samples, _ in png.filtered_bands(content))
        if is_png
        else iter_sample_bands(content)
    )
    try:
        return sum(band.size for band in bands) > 0
    except DECODE_ERRORS:
        return False


def prepare_for_image_source(content: bytes) -> bytes | None:
    """Return the bytes for Spark's image source if the file is intact and its encoding is unsupported here.

    Greyscale images deeper than 8 bits are excluded, because the image source would keep only the low byte.
    """
    try:
        if content.startswith(jpeg.SIGNATURE):
            return jpeg.strip_colour_profile(content)
        if content.startswith(png.SIGNATURE):
            return content if png.needs_image_source(content) else None
        return (
            content
            if content.startswith(tiff.SIGNATURES) and tiff.is_foreign(content)
            else None
        )
    except DECODE_ERRORS:
        return None


def read_geo_fields(
    content: bytes, tags: tuple[int, ...] = tiff.GEOTIFF_TAGS
) -> list[tiff.Field]:
    """Return a TIFF file's georeferencing fields, or an empty list if its IFD is corrupt."""
    try:
        return [field for field in tiff.read_fields(content) if field[0] in tags]
    except DECODE_ERRORS:
        return []


def iter_sample_bands(content: bytes) -> Iterator[np.ndarray]:
    """Yield full-width bands of the file's native 8- or 16-bit channels. Raises one of `DECODE_ERRORS` on failure."""
    if content.startswith(png.SIGNATURE):
        yield from png.bands(content)
    elif content.startswith(tiff.SIGNATURES):
        yield from tiff.bands(content)
    else:
        yield _decode_bmp(content)


def _decode_bmp(content: bytes) -> np.ndarray:
    signature, data_offset, width, height, bit_depth, compression = struct.unpack_from(
        "<2s8xI4xii2xHI", content
    )
    if signature != b"BM" or bit_depth != 24 or compression or width < 1:
        raise ValueError("not a 24-bit BMP")
    pitch = (3 * width + 3) // 4 * 4
    rows = np.frombuffer(content, np.uint8, abs(height) * pitch, data_offset).reshape(
        -1, pitch
    )
    return rows[:: -1 if height > 0 else 1, : 3 * width].reshape(-1, width, 3)[
        :, :, ::-1
    ]
