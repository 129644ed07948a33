"""Blend tiles into a rectangular region of a mosaic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np

from tileloom.kernels.raster import PlacedImage, overlap

# Minimum pixel weight, so that the far ends of an elongated tile still contribute.
MIN_WEIGHT = 1e-3
# Added before truncation, so that blending identical values reproduces them exactly.
ROUNDING_EPSILON = 1e-6

_MAX_CACHED_MASK_PIXELS = 128 * 128


class Canvas:
    """Blends tiles incrementally. Memory use depends only on the canvas size, not on the number of tiles.

    In "none" mode, later tiles overwrite earlier ones, so tiles must be added in index order.
    """

    def __init__(
        self,
        y: int,
        x: int,
        height: int,
        width: int,
        blending: str,
        sigma_ratio: float | None = None,
    ) -> None:
        self.y = y
        self.x = x
        self.height = height
        self.width = width
        self.blending = blending
        self.sigma_ratio = sigma_ratio
        dtype = {"none": np.uint8, "average": np.uint32, "gaussian": np.float64}[
            blending
        ]
        self._sums = np.zeros((height, width, 3), dtype)
        # Initialise weights far below any rounding error to avoid a zero check before dividing.
        self._weights = (
            None if blending == "none" else np.full((height, width, 3), 1e-300, dtype)
        )

    def visible(self, y: int, x: int, height: int, width: int) -> tuple[slice, slice]:
        """Return the row and column slices of a tile that intersect this canvas."""
        return (
            overlap(y, height, self.y, self.height)[0],
            overlap(x, width, self.x, self.width)[0],
        )

    def add(self, y: int, x: int, height: int, width: int, samples: np.ndarray) -> None:
        """Add a tile at the given position. `samples` must contain only its visible region."""
        rows, canvas_rows = overlap(y, height, self.y, self.height)
        columns, canvas_columns = overlap(x, width, self.x, self.width)
        target = self._sums[canvas_rows, canvas_columns]
        samples = samples.reshape(target.shape)
        if self.blending == "none":
            target[:] = samples
        elif self.blending == "average":
            target += samples
            self._weights[canvas_rows, canvas_columns] += 1
        else:
            weights = gaussian_weights(height, width, self.sigma_ratio, rows, columns)
            target += weights * samples
            self._weights[canvas_rows, canvas_columns] += weights

    def place(self, y: int, x: int, tile: np.ndarray) -> None:
        """Add a full tile, clipping it to the canvas."""
        bounds = y, x, *tile.shape[:2]
        self.add(*bounds, tile[self.visible(*bounds)])

    def finish(self) -> np.ndarray:
        """Return the blended image, with uncovered pixels black. The canvas cannot be reused afterwards."""
        if self.blending == "average":
            self._sums //= np.maximum(self._weights, 1)
        elif self.blending == "gaussian":
            self._sums /= self._weights
            self._sums += ROUNDING_EPSILON
        return self._sums.astype(np.uint8, copy=False)


class BufferedCanvas:
    """Equivalent to `Canvas`, but buffers tiles until `finish`. Uses less time and memory when few tiles overlap."""

    def __init__(
        self,
        y: int,
        x: int,
        height: int,
        width: int,
        blending: str,
        sigma_ratio: float | None = None,
    ) -> None:
        self._blend = partial(
            blend_area, y, x, height, width, blending=blending, sigma_ratio=sigma_ratio
        )
        self._tiles: list[PlacedImage] = []

    def place(self, y: int, x: int, tile: np.ndarray) -> None:
        self._tiles.append((y, x, tile))

    def finish(self) -> np.ndarray:
        return self._blend(self._tiles)


def blend_area(
    y: int,
    x: int,
    height: int,
    width: int,
    tiles: Sequence[PlacedImage],
    blending: str,
    sigma_ratio: float | None = None,
) -> np.ndarray:
    """Blend full in-memory tiles (y, x, samples), given in index order, with the same result as `Canvas`.

    Tiles from the same image match almost everywhere they overlap, and blending equal values is a no-op. Tiles
    are therefore copied to the output first, and only the conflicting samples are averaged.
    """
    result = np.zeros((height, 3 * width), np.uint8)
    clipped_tiles = []
    for top, left, samples in tiles:
        rows, canvas_rows = overlap(top, samples.shape[0], y, height)
        columns, canvas_columns = overlap(
            3 * left, 3 * samples.shape[1], 3 * x, 3 * width
        )
        result[canvas_rows, canvas_columns] = visible = samples.reshape(
            len(samples), -1
        )[rows, columns]
        clipped_tiles.append(
            (visible, (canvas_rows, canvas_columns), samples.shape[:2], rows, columns)
        )
    if blending == "none" or len(clipped_tiles) == 1:
        return result.reshape(height, width, 3)

    conflict_mask = np.zeros(result.shape, bool)
    for visible, region, *_ in clipped_tiles:
        conflict_mask[region] |= visible != result[region]
    conflict_indices = np.flatnonzero(conflict_mask)
    sum_index_map = np.empty(result.shape, np.int32)
    sum_index_map.put(
        conflict_indices, np.arange(len(conflict_indices), dtype=np.int32)
    )
    sums, total_weights = np.zeros((2, len(conflict_indices)))
    for visible, region, shape, rows, columns in clipped_tiles:
        row, column = np.divmod(np.flatnonzero(conflict_mask[region]), visible.shape[1])
        weights = 1.0
        sum_indices = sum_index_map[region][row, column]
        if blending == "gaussian":
            y_weights, x_weights = _gaussian_factors(*shape, sigma_ratio)
            weights = np.maximum(
                y_weights[rows][row] * x_weights[columns][column], MIN_WEIGHT
            )
        sums[sum_indices] += weights * visible[row, column]
        total_weights[sum_indices] += weights
    result.put(
        conflict_indices, (sums / total_weights + ROUNDING_EPSILON).astype(np.uint8)
    )
    return result.reshape(height, width, 3)


def gaussian_weights(
    height: int, width: int, sigma_ratio: float, rows: slice, columns: slice
) -> np.ndarray:
    """Return a slice of a tile's centred Gaussian weight mask. Sigma is `sigma_ratio` times the shorter side."""
    if height * width <= _MAX_CACHED_MASK_PIXELS:
        return _full_mask(height, width, sigma_ratio)[rows, columns]
    return _compute_mask(height, width, sigma_ratio, rows, columns)


@lru_cache(maxsize=64)
def _full_mask(height: int, width: int, sigma_ratio: float) -> np.ndarray:
    return _compute_mask(height, width, sigma_ratio, slice(0, height), slice(0, width))


def _compute_mask(
    height: int, width: int, sigma_ratio: float, rows: slice, columns: slice
) -> np.ndarray:
    y_weights, x_weights = _gaussian_factors(height, width, sigma_ratio)
    mask = y_weights[rows, None] * x_weights[3 * columns.start : 3 * columns.stop]
    return np.maximum(mask, MIN_WEIGHT, out=mask).reshape(len(mask), -1, 3)


@lru_cache(maxsize=512)
def _gaussian_factors(
    height: int, width: int, sigma_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the separable Gaussian factors: one per row, and one per sample within a row."""
    two_sigma_sq = 2 * (sigma_ratio * min(height, width)) ** 2
    y_weights, x_weights = (
        np.exp(-((np.arange(length) - (length - 1) / 2) ** 2) / two_sigma_sq)
        for length in (height, width)
    )
    return y_weights, x_weights.repeat(3)
