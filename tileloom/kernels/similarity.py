"""Sliding-window structural similarity (SSIM, Wang et al. 2004) and multi-scale SSIM (Wang et al. 2003)."""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np

# SSIM stabilising constants: (0.01 * 255) ** 2 and (0.03 * 255) ** 2.
C1, C2 = 6.5025, 58.5225

BOX_WINDOW = (1.0,) * 7
GAUSSIAN_WINDOW = tuple(np.exp(-(np.arange(-5, 6) ** 2) / (2 * 1.5**2)).tolist())
SCALE_EXPONENTS = (0.0448, 0.2856, 0.3001, 0.2363, 0.1333)

_BLOCK_SIZE = 64


def compute_ssim_terms(
    image_a: np.ndarray,
    image_b: np.ndarray,
    window: tuple[float, ...],
    variance_factor: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the luminance and contrast-structure terms, channels first, for every window fully inside the images.

    Windows are processed in cache-sized blocks, and their means are computed by two banded matrix multiplications.
    """
    matrix = _sliding_window_matrix(window)
    halo = len(window) - 1
    stabiliser = C2 / variance_factor
    height, width, channels = image_a.shape
    luminance, contrast_structure = np.empty((2, channels, height - halo, width - halo))
    for y, x in product(
        range(0, height - halo, _BLOCK_SIZE), range(0, width - halo, _BLOCK_SIZE)
    ):
        rows = min(_BLOCK_SIZE, height - halo - y)
        columns = min(_BLOCK_SIZE, width - halo - x)
        values = np.empty((4, channels, rows + halo, columns + halo))
        for index, image in enumerate((image_a, image_b)):
            values[index] = image[
                y : y + rows + halo, x : x + columns + halo
            ].transpose(2, 0, 1)
        values[2], values[3] = values[0] * values[1], values[0] ** 2 + values[1] ** 2
        vertical_means = (matrix[:rows, : rows + halo] @ values).reshape(
            -1, columns + halo
        )
        mean_a, mean_b, mean_ab, mean_squares = (
            vertical_means @ matrix[:columns, : columns + halo].T
        ).reshape(4, channels, rows, columns)
        product_of_means = mean_a * mean_b
        squared_means = mean_a * mean_a + mean_b * mean_b
        luminance[:, y : y + rows, x : x + columns] = (2 * product_of_means + C1) / (
            squared_means + C1
        )
        contrast_structure[:, y : y + rows, x : x + columns] = (
            2 * (mean_ab - product_of_means) + stabiliser
        ) / (mean_squares - squared_means + stabiliser)
    return luminance, contrast_structure


def downsample_unrounded(image: np.ndarray) -> np.ndarray:
    """Average each 2x2 block without rounding. A trailing odd row or column is dropped."""
    height = image.shape[0] // 2 * 2
    width = image.shape[1] // 2 * 2
    row_pair_sums = np.add(image[0:height:2], image[1:height:2], dtype=np.float64)
    return (row_pair_sums[:, 0:width:2] + row_pair_sums[:, 1:width:2]) / 4


@cache
def _sliding_window_matrix(window: tuple[float, ...]) -> np.ndarray:
    return sum(
        weight / sum(window) * np.eye(_BLOCK_SIZE, _BLOCK_SIZE + len(window) - 1, k)
        for k, weight in enumerate(window)
    )
