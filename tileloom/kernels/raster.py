"""Operations on 8-bit image arrays of shape (height, width, channels)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Exact sums over the samples of two images a and b. They are additive across any partitioning of the images.
MOMENTS = ("samples", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
MOMENT_COLUMNS = ", ".join(f"{name} BIGINT" for name in MOMENTS)

# (top row, left column, samples)
PlacedImage = tuple[int, int, np.ndarray]

_CHUNK_SAMPLES = 1 << 15
_GAP_ROWS = 256


def as_image(pixels: bytes, width: int, channels: int = 3) -> np.ndarray:
    return np.frombuffer(pixels, np.uint8).reshape(-1, width, channels)


def to_bytes(image: np.ndarray) -> bytes:
    """Serialise an image. For a cropped view, this is much faster than plain `tobytes`, which copies sample by sample."""
    return np.ascontiguousarray(image).tobytes()


def to_rgb(image: np.ndarray) -> np.ndarray:
    """Convert to 8-bit RGB: replicate greyscale, drop alpha without blending and keep the high byte of 16-bit samples."""
    if image.dtype == np.uint16:
        image = (image >> 8).astype(np.uint8)
    channels = (0, 0, 0) if image.shape[2] < 3 else (0, 1, 2)
    return (
        image
        if image.shape[2] == 3
        else np.stack([image[:, :, channel] for channel in channels], axis=2)
    )


def sample_sum(image: np.ndarray) -> int:
    return int(image.sum(dtype=np.uint64))


def downsample(image: np.ndarray) -> np.ndarray:
    """Average each 2x2 block, rounding half up. A trailing odd row or column is dropped."""
    height = image.shape[0] // 2 * 2
    width = image.shape[1] // 2 * 2
    row_pair_sums = image[0:height:2].astype(np.uint16) + image[1:height:2]
    return (
        (row_pair_sums[:, 0:width:2] + row_pair_sums[:, 1:width:2] + 2) >> 2
    ).astype(np.uint8)


def compute_moments(image_a: np.ndarray, image_b: np.ndarray) -> dict[str, int]:
    """Compute the `MOMENTS` of two images of the same shape. Sums of 256 products are exact in float32."""
    image_a = image_a.ravel()
    image_b = image_b.ravel()
    sums = np.zeros((2, 3), np.int64)
    for start in range(0, image_a.size, _CHUNK_SAMPLES):
        count = min(_CHUNK_SAMPLES, image_a.size - start)
        factors = np.zeros((3, count + -count % 256), np.float32)
        factors[0, :count], factors[1, :count], factors[2] = (
            image_a[start:][:count],
            image_b[start:][:count],
            1,
        )
        blocks = factors.reshape(3, -1, 256)
        sums += np.vecdot(blocks[:2, None], blocks).sum(axis=2, dtype=np.int64)
    (sum_aa, sum_ab, sum_a), (_, sum_bb, sum_b) = sums.tolist()
    return dict(
        zip(MOMENTS, (image_a.size, sum_a, sum_b, sum_aa, sum_bb, sum_ab), strict=True)
    )


def squared_error(image_a: np.ndarray, image_b: np.ndarray) -> int:
    abs_diff = (np.maximum(image_a, image_b) - np.minimum(image_a, image_b)).astype(
        np.uint16
    )
    return int((abs_diff * abs_diff).sum(dtype=np.uint64))


def overlap(
    start: int, length: int, other_start: int, other_length: int
) -> tuple[slice, slice]:
    """Return the intersection of two overlapping intervals as a slice into each."""
    low = max(start, other_start)
    high = min(start + length, other_start + other_length)
    return slice(low - start, high - start), slice(
        low - other_start, high - other_start
    )


def bands(
    patches: Iterable[PlacedImage], shape: tuple[int, int, int]
) -> Iterator[np.ndarray]:
    """Assemble (y, x, samples) patches into full-width bands, filling gaps with black.

    Patches must be in row-major order, and those that start in the same row must have the same height.
    """
    height, width, channels = shape

    def fill_gap(start: int, stop: int) -> Iterator[np.ndarray]:
        for top in range(start, stop, _GAP_ROWS):
            yield np.zeros((min(_GAP_ROWS, stop - top), width, channels), np.uint8)

    band, top, next_row = None, None, 0
    for y, x, patch in patches:
        if y != top:
            if band is not None:
                yield band
            yield from fill_gap(next_row, y)
            band, top, next_row = (
                np.zeros((len(patch), width, channels), np.uint8),
                y,
                y + len(patch),
            )
        band[:, x : x + patch.shape[1]] = patch
    if band is not None:
        yield band
    yield from fill_gap(next_row, height)


def iter_row_ranges(
    image_bands: Iterable[np.ndarray], ranges: Iterable[tuple[int, int]]
) -> Iterator[np.ndarray]:
    """Yield the rows of each [top, bottom) range, clipped to the image height. Ranges must be sorted by top.

    Bands are read lazily and released once they are no longer needed.
    """
    band_iter, buffered, rows_read = iter(image_bands), [], 0
    for top, bottom in ranges:
        while rows_read < bottom and (band := next(band_iter, None)) is not None:
            buffered.append((rows_read, band))
            rows_read += len(band)
        buffered = [
            (start, band) for start, band in buffered if start + len(band) > top
        ]
        yield np.concatenate(
            [
                band[max(top - start, 0) : max(bottom - start, 0)]
                for start, band in buffered
            ]
        )
