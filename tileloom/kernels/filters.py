"""The built-in enhancer and its component filters. Tile borders are padded by edge replication."""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np

# Three passes of this box filter along each axis make a Gaussian blur of radius 2 (Gwosdek et al. 2011).
BLUR_TAPS = (3, 8, 8, 8, 3)
BLUR_PASSES = 3
SHARPEN_PERCENT = 150
SHARPEN_THRESHOLD = 3

_BLUR_RADIUS = BLUR_PASSES * (len(BLUR_TAPS) // 2)
# Biased slightly upward, so that floating-point error never puts an exact integer result just below its value.
_BLUR_SCALE = (1 + 1e-12) / sum(BLUR_TAPS) ** (2 * BLUR_PASSES)
_SPAN_SIZE = 32

# Radius, in pixels, within which a sample can affect the output of `enhance`.
ENHANCE_RADIUS = 1 + _BLUR_RADIUS


def median(image: np.ndarray) -> np.ndarray:
    """Apply a 3x3 median filter to each channel.

    After sorting each column of the window, the result is the median of the largest minimum, the median of
    medians and the smallest maximum. Neighbours are addressed as offsets into one flat array, which NumPy
    processes much faster than many short rows.
    """
    height, width, channels = image.shape
    padded = np.concatenate([image[:, :1], image, image[:, -1:]], axis=1)
    flat = np.concatenate([padded[:1], padded, padded[-1:], padded[-1:]]).ravel()
    pitch = (width + 2) * channels
    above, current, below = (
        flat[row * pitch : (row + height) * pitch + 2 * channels] for row in range(3)
    )
    low = np.minimum(above, current)
    high = np.maximum(above, current)
    mid = np.maximum(low, np.minimum(high, below))
    np.minimum(low, below, out=low)
    np.maximum(high, below, out=high)
    left = slice(-2 * channels)
    centre = slice(channels, -channels)
    right = slice(2 * channels, None)
    medians = _median_of_three(
        np.maximum(np.maximum(low[left], low[centre]), low[right]),
        _median_of_three(mid[left], mid[centre], mid[right]),
        np.minimum(np.minimum(high[left], high[centre]), high[right]),
    )
    return np.ascontiguousarray(medians.reshape(height, width + 2, channels)[:, :width])


def blur(image: np.ndarray) -> np.ndarray:
    """Apply a radius-2 Gaussian blur that is exact except for one final half-up rounding.

    All passes along an axis are combined into one banded matrix multiplication. The vertical pass has integer
    coefficients and sums that are exact in float32. In the horizontal pass, the float64 error is far smaller
    than the 1 / 30**6 gap between possible results.
    """
    height, width, _ = image.shape
    scanlines = image.reshape(height, -1)
    result = np.empty(scanlines.shape, np.uint8)
    for rows, source_rows, y_matrix in _blur_spans(height, 1, np.float32):
        band = scanlines[source_rows].astype(np.float32)
        band += 0.5
        vertical_sums = (band.T @ y_matrix.T).astype(np.float64).reshape(width, -1)
        means = np.empty_like(vertical_sums)
        for columns, source_columns, x_matrix in _blur_spans(
            width, _BLUR_SCALE, np.float64
        ):
            np.matmul(x_matrix, vertical_sums[source_columns], out=means[columns])
        result[rows] = means.astype(np.uint8).reshape(scanlines.shape[1], -1).T
    return result.reshape(image.shape)


def unsharp_mask(
    image: np.ndarray, blurred: np.ndarray, percent: int, threshold: int
) -> np.ndarray:
    """Amplify the difference between each sample and its blurred value wherever it exceeds the threshold."""
    lookup_indices = image.astype(np.uint16)
    lookup_indices <<= 8
    lookup_indices |= blurred
    return _sharpen_lookup_table(percent, threshold).take(lookup_indices, mode="clip")


def sharpen(image: np.ndarray) -> np.ndarray:
    return unsharp_mask(image, blur(image), SHARPEN_PERCENT, SHARPEN_THRESHOLD)


def enhance(image: np.ndarray) -> np.ndarray:
    return sharpen(median(image))


# Maps each filter name to its function and the radius within which a sample can affect its output.
FILTERS_BY_NAME = {
    "median": (median, 1),
    "blur": (blur, _BLUR_RADIUS),
    "sharpen": (sharpen, _BLUR_RADIUS),
    "enhance": (enhance, ENHANCE_RADIUS),
}


def _median_of_three(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))


@lru_cache(maxsize=64)
def _sharpen_lookup_table(percent: int, threshold: int) -> np.ndarray:
    """Build a table of sharpened values indexed by [sample, blurred]. The adjustment is truncated toward zero."""
    sample, blurred = np.ogrid[:256, :256]
    detail = sample - blurred
    adjustment = np.sign(detail) * (abs(detail) * percent // 100)
    return (
        np.where(abs(detail) > threshold, sample + adjustment, sample)
        .clip(0, 255)
        .astype(np.uint8)
    )


@lru_cache(maxsize=512)
def _blur_spans(
    length: int, scale: float, dtype: type
) -> list[tuple[slice, slice, np.ndarray]]:
    """Split an axis into (output slice, input slice, matrix) spans, so the cost is linear in its length."""
    spans = []
    for start in range(0, length, _SPAN_SIZE):
        stop = min(start + _SPAN_SIZE, length)
        source_start = max(start - _BLUR_RADIUS, 0)
        source_stop = min(stop + _BLUR_RADIUS, length)
        matrix = _blur_matrix(source_stop - source_start, scale, dtype)[
            start - source_start : stop - source_start
        ]
        spans.append((slice(start, stop), slice(source_start, source_stop), matrix))
    return spans


@cache
def _blur_matrix(length: int, scale: float, dtype: type) -> np.ndarray:
    single_pass = np.zeros((length, length))
    indices = np.arange(length)
    for offset, tap in enumerate(BLUR_TAPS, start=-(len(BLUR_TAPS) // 2)):
        single_pass[indices, (indices + offset).clip(0, length - 1)] += tap
    return (np.linalg.matrix_power(single_pass, BLUR_PASSES) * scale).astype(dtype)
