"""Regression models that predict the residual to add to a damaged sample to recover the clean one.

Both kinds are linear in a fixed set of integer features, with coefficients shared across the three channels:

    linear   the sample's 3x3 neighbourhood
    robust   neighbourhood sums of samples and medians, plus outlier terms that distinguish impulse noise from edges

Fitting therefore needs only the sums of pairwise feature products (the Gram matrix). These are exact integers,
additive across strips, images and machines, so training is a single deterministic aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from math import isqrt

import numpy as np

from tileloom.kernels.filters import median

# Radius, in pixels, of the neighbourhood used to compute a sample's features.
KERNEL_RADIUS = 2

_IMPULSE_NOISE_THRESHOLDS = (12, 48)
_BAND_SAMPLES = 1 << 13


def compute_product_sums(
    clean: np.ndarray, damaged: np.ndarray, row_slice: slice, kind: str
) -> np.ndarray:
    """Compute the Gram matrix of the features, a constant 1 and the target residual over the given rows."""
    gram = 0
    for band, features in _iter_feature_bands(damaged, row_slice, kind):
        design = np.ones((len(features) + 2, *features[0].shape))
        for index, feature in enumerate(features):
            design[index] = feature
        np.subtract(clean[band], damaged[band], out=design[-1], dtype=np.float64)
        design = design.reshape(len(design), -1)
        gram += (design @ design.T).astype(np.int64)
    return gram


def fit(product_sums: Sequence[int]) -> list[float]:
    """Return least-squares feature weights followed by the bias, given flattened `compute_product_sums` output."""
    gram = _to_gram_matrix(product_sums)
    totals, num_samples = gram[-2], gram[-2, -2]
    centred = (gram * num_samples - np.outer(totals, totals)).astype(np.float64)
    weights = np.linalg.lstsq(centred[:-2, :-2], centred[:-2, -1], rcond=1e-13)[0]
    return [
        *weights.tolist(),
        float(totals[-1] - weights @ totals[:-2].astype(np.float64)) / num_samples,
    ]


def compute_mse(
    product_sums: Sequence[int], coefficients: Sequence[float]
) -> tuple[int, float, float]:
    """Return the sample count and the mean squared error before and after the unrounded correction."""
    gram = _to_gram_matrix(product_sums)
    num_samples = gram[-2, -2]
    error_weights = np.array([Fraction(value) for value in (*coefficients, -1)])
    return (
        num_samples,
        gram[-1, -1] / num_samples,
        float(error_weights @ gram @ error_weights / num_samples),
    )


def restore(
    damaged: np.ndarray, kind: str, coefficients: Sequence[float]
) -> np.ndarray:
    result = np.empty(damaged.shape, np.uint8)
    *weights, bias = np.float32(coefficients)
    for band, features in _iter_feature_bands(damaged, slice(0, len(damaged)), kind):
        estimate = damaged[band] + np.float32(bias + 0.5)
        for weight, feature in zip(weights, features, strict=True):
            estimate += weight * feature
        result[band] = estimate.clip(0, 255)
    return result


def _to_gram_matrix(product_sums: Sequence[int]) -> np.ndarray:
    """Reshape the sums into a square matrix, using Python integers so that products cannot overflow."""
    return np.array([int(value) for value in product_sums], dtype=object).reshape(
        isqrt(len(product_sums)), -1
    )


def _iter_feature_bands(
    image: np.ndarray, row_slice: slice, kind: str
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    height, width, _ = image.shape
    columns = np.arange(-KERNEL_RADIUS, width + KERNEL_RADIUS).clip(0, width - 1)
    band_height = max(_BAND_SAMPLES // (3 * width), 8)
    for top in range(row_slice.start, row_slice.stop, band_height):
        bottom = min(top + band_height, row_slice.stop)
        padded = image.take(
            np.arange(top - KERNEL_RADIUS, bottom + KERNEL_RADIUS).clip(0, height - 1),
            axis=0,
        ).take(columns, axis=1)
        yield slice(top, bottom), _FEATURE_EXTRACTORS[kind](padded)


def _shifted_view(padded: np.ndarray, dy: int, dx: int) -> np.ndarray:
    height = padded.shape[0] - 2 * KERNEL_RADIUS
    width = padded.shape[1] - 2 * KERNEL_RADIUS
    return padded[
        KERNEL_RADIUS + dy : KERNEL_RADIUS + dy + height,
        KERNEL_RADIUS + dx : KERNEL_RADIUS + dx + width,
    ]


def _linear_features(padded: np.ndarray) -> list[np.ndarray]:
    return [_shifted_view(padded, dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _robust_features(padded: np.ndarray) -> list[np.ndarray]:
    """Return the sample, its local median, symmetric neighbour sums of both, and soft-thresholded deviations."""
    raw = padded.astype(np.int16)
    smoothed = median(padded).astype(np.int16)

    def sum_symmetric_neighbours(plane: np.ndarray, dy: int, dx: int) -> np.ndarray:
        rotated_offsets = ((dy, dx), (dx, -dy), (-dy, -dx), (-dx, dy))
        return sum(_shifted_view(plane, *shift) for shift in rotated_offsets)

    sample = _shifted_view(raw, 0, 0)
    local_median = _shifted_view(smoothed, 0, 0)
    deviation = sample - local_median
    return [
        sample,
        local_median,
        *(
            sum_symmetric_neighbours(raw, *offset)
            for offset in ((0, 1), (1, 1), (0, 2))
        ),
        *(sum_symmetric_neighbours(smoothed, *offset) for offset in ((0, 1), (1, 1))),
        *(
            deviation - deviation.clip(-threshold, threshold)
            for threshold in _IMPULSE_NOISE_THRESHOLDS
        ),
    ]


_FEATURE_EXTRACTORS: dict[str, Callable[[np.ndarray], list[np.ndarray]]] = {
    "linear": _linear_features,
    "robust": _robust_features,
}
