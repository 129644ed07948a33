"""Whole-array NumPy reference implementations of the image operations, used to verify job output."""

from __future__ import annotations

import hashlib
import math
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sha256(image: np.ndarray) -> str:
    return hashlib.sha256(image.astype(np.uint8).tobytes()).hexdigest()


def summary(image: np.ndarray) -> dict:
    return {
        "height": image.shape[0],
        "width": image.shape[1],
        "sample_sum": int(image.sum()),
        "sha256": sha256(image),
    }


def parse_image(
    pixels: bytes | None, height: int | None, width: int | None
) -> np.ndarray | None:
    if (
        None in (pixels, height, width)
        or min(height, width) < 1
        or len(pixels) != height * width * 3
    ):
        return None
    return np.frombuffer(pixels, np.uint8).reshape(height, width, 3).astype(np.int64)


def neighbourhoods(image: np.ndarray) -> np.ndarray:
    windows = sliding_window_view(
        np.pad(image, ((1, 1), (1, 1), (0, 0)), "edge"), (3, 3), axis=(0, 1)
    )
    return windows.reshape(*image.shape, 9)


def median(image: np.ndarray) -> np.ndarray:
    return np.sort(neighbourhoods(image))[..., 4].astype(np.int64)


def blur(image: np.ndarray) -> np.ndarray:
    values = image.astype(np.int64)
    for axis in (1, 1, 1, 0, 0, 0):
        indices = np.arange(values.shape[axis])
        taps = zip(range(-2, 3), (3, 8, 8, 8, 3), strict=True)
        values = sum(
            weight * values.take(indices + offset, axis, mode="clip")
            for offset, weight in taps
        )
    return (2 * values + 30**6) // (2 * 30**6)


def sharpen(image: np.ndarray, percent: int = 150, threshold: int = 3) -> np.ndarray:
    detail = image - blur(image)
    return (
        np.where(
            abs(detail) > threshold, image + np.trunc(detail * percent / 100), image
        )
        .clip(0, 255)
        .astype(int)
    )


def enhance(image: np.ndarray) -> np.ndarray:
    return sharpen(median(image))


def stencil(image: np.ndarray) -> np.ndarray:
    padded = np.pad(image / 255, ((1, 1), (1, 1), (0, 0)))
    neighbour_sum = (
        padded[:-2, 1:-1] + padded[2:, 1:-1] + padded[1:-1, :-2] + padded[1:-1, 2:]
    )
    output = (
        1.25 * image / 255
        - 0.125 * neighbour_sum
        + 0.25 * np.roll(image, -1, axis=2) / 255
        + 0.01
    )
    return (output.clip(0, 1) * 255).astype(int)


def grid(
    height: int,
    width: int,
    tile_size: int = 512,
    overlap: int = 32,
    edge: str = "clamped",
) -> list[tuple]:
    """Return (y, x, height, width) for each tile in index order."""
    if edge == "ragged":
        size, starts = tile_size, [
            range(0, length, tile_size - overlap) for length in (height, width)
        ]
    else:
        size = min(tile_size, height, width)
        starts = [
            [*(range(0, n - size, size - overlap) if n > size else ()), n - size]
            for n in (height, width)
        ]
    return [
        (y, x, min(size, height - y), min(size, width - x)) for y, x in product(*starts)
    ]


def blend(
    tiles: list[tuple], mode: str, height: int, width: int, top: int = 0, left: int = 0
) -> np.ma.MaskedArray:
    """Blend (y, x, samples) tiles, given in index order, over a rectangular region and mask uncovered pixels."""
    sums = np.zeros((height, width, 3))
    weights = np.zeros((height, width, 3))
    for y, x, samples in tiles:
        h, w, _ = samples.shape
        rows = np.arange(max(top - y, 0), min(top + height - y, h))[:, None]
        columns = np.arange(max(left - x, 0), min(left + width - x, w))
        region = (rows + y - top, columns + x - left)
        weight = 1
        if mode == "gaussian":
            squared_distance = (rows - (h - 1) / 2) ** 2 + (columns - (w - 1) / 2) ** 2
            weight = np.maximum(
                0.001, np.exp(-squared_distance / (2 * (0.5 * min(h, w)) ** 2))
            )[..., None]
        if mode == "none":
            sums[region] = weights[region] = 0
        sums[region] += weight * samples[rows, columns]
        weights[region] += weight
    return np.ma.array(
        np.floor(sums / np.maximum(weights, 1e-9) + 1e-6).astype(int), mask=weights == 0
    )


def enhance_tiled(
    image: np.ndarray,
    tile_grid: list[tuple],
    mode: str = "gaussian",
    tile_filter=enhance,
) -> np.ndarray:
    tiles = [
        (y, x, tile_filter(image[y : y + h, x : x + w])) for y, x, h, w in tile_grid
    ]
    return blend(tiles, mode, *image.shape[:2]).data


def downsample(image: np.ndarray) -> np.ndarray:
    height = image.shape[0] // 2
    width = image.shape[1] // 2
    return (
        image[: 2 * height, : 2 * width]
        .reshape(height, 2, width, 2, 3)
        .mean(axis=(1, 3))
    )


def downsample_rounded(image: np.ndarray) -> np.ndarray:
    return np.floor(downsample(image) + 0.5).astype(int)


def metrics(a: np.ndarray, b: np.ndarray) -> dict:
    mse = float(((a.astype(float) - b) ** 2).mean())
    covariance = ((a - a.mean()) * (b - b.mean())).mean()
    luminance = (2 * a.mean() * b.mean() + 6.5025) / (
        a.mean() ** 2 + b.mean() ** 2 + 6.5025
    )
    ssim = luminance * (2 * covariance + 58.5225) / (a.var() + b.var() + 58.5225)
    return {
        "psnr_db": 20 * math.log10(255 / math.sqrt(mse)) if mse else math.inf,
        "ssim": float(ssim),
    }
