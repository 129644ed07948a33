"""Sequential reference implementations of tile and mosaic operations, used to verify job output."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import combinations, product
from operator import itemgetter

import numpy as np

from tests.support import plain
from tests.support.tables import rows_of


@cache
def current_tiles(data_dir: str, max_attempt: float = float("inf")) -> list[dict]:
    """Return each tile's latest valid attempt up to `max_attempt`, with its `image`, ordered by mosaic and index."""
    latest = {}
    for row in sorted(
        rows_of(data_dir, "tiles"), key=itemgetter("mosaic_id", "tile_index", "attempt")
    ):
        image = plain.parse_image(row["pixels"], row["height"], row["width"])
        if image is not None and row["attempt"] <= max_attempt:
            latest[row["mosaic_id"], row["tile_index"]] = {**row, "image": image}
    return list(latest.values())


def group_by_mosaic(tiles: list[dict]) -> dict[int, list[dict]]:
    mosaics = defaultdict(list)
    for tile in tiles:
        mosaics[tile["mosaic_id"]].append(tile)
    return mosaics


def extent(tiles: list[dict]) -> tuple[int, int]:
    return max(tile["y"] + tile["height"] for tile in tiles), max(
        tile["x"] + tile["width"] for tile in tiles
    )


def window(
    tiles: list[dict], top: int, left: int, size: int, mode: str = "gaussian"
) -> np.ma.MaskedArray:
    """Blend a square window of one mosaic, clipped to the mosaic's extent."""
    height, width = extent(tiles)
    height, width = min(size, height - top), min(size, width - left)
    overlapping = [
        t
        for t in tiles
        if -t["height"] < t["y"] - top < height and -t["width"] < t["x"] - left < width
    ]
    return plain.blend(
        [(t["y"], t["x"], t["image"]) for t in overlapping],
        mode,
        height,
        width,
        top,
        left,
    )


def blocks(
    tiles: list[dict], mode: str = "gaussian"
) -> dict[tuple[int, int], np.ma.MaskedArray]:
    """Return the blocks of one mosaic that intersect a tile, keyed by (block_y, block_x)."""
    block_keys = set()
    for tile in tiles:
        spans = ((tile["y"], tile["height"]), (tile["x"], tile["width"]))
        block_keys.update(
            product(
                *(
                    range(start // 256, (start + length - 1) // 256 + 1)
                    for start, length in spans
                )
            )
        )
    return {
        (row, column): window(tiles, 256 * row, 256 * column, 256, mode)
        for row, column in block_keys
    }


def block_rows(tiles: list[dict], mode: str = "gaussian") -> list[dict]:
    return [
        {
            "mosaic_id": mosaic_id,
            "block_y": row,
            "block_x": column,
            **plain.summary(block.data),
        }
        for mosaic_id, mosaic_tiles in group_by_mosaic(tiles).items()
        for (row, column), block in blocks(mosaic_tiles, mode).items()
    ]


def compute_seams(tiles: list[dict]) -> list[dict]:
    seams = []
    for a, b in (
        pair
        for mosaic_tiles in group_by_mosaic(tiles).values()
        for pair in combinations(mosaic_tiles, 2)
    ):
        top, bottom = max(a["y"], b["y"]), min(
            a["y"] + a["height"], b["y"] + b["height"]
        )
        left, right = max(a["x"], b["x"]), min(a["x"] + a["width"], b["x"] + b["width"])
        if top < bottom and left < right:
            crop_a, crop_b = (
                t["image"][
                    top - t["y"] : bottom - t["y"], left - t["x"] : right - t["x"]
                ]
                for t in (a, b)
            )
            seams.append(
                {
                    "mosaic_id": a["mosaic_id"],
                    "tile_a": a["tile_index"],
                    "tile_b": b["tile_index"],
                    "shared_pixels": crop_a.size // 3,
                    "mean_difference": (crop_a - crop_b).mean(),
                    "mean_abs_difference": abs(crop_a - crop_b).mean(),
                    "max_abs_difference": abs(crop_a - crop_b).max(),
                }
            )
    return seams


def compute_corrections(tiles: list[dict]) -> list[dict]:
    corrections = []
    for mosaic_id, mosaic_tiles in group_by_mosaic(tiles).items():
        row_by_tile = {tile["tile_index"]: i for i, tile in enumerate(mosaic_tiles)}
        matrix = np.diag(
            [0.1 * tile["width"] * tile["height"] for tile in mosaic_tiles]
        )
        rhs = np.zeros(len(mosaic_tiles))
        for seam in compute_seams(mosaic_tiles):
            pair = [row_by_tile[seam["tile_a"]], row_by_tile[seam["tile_b"]]]
            matrix[np.ix_(pair, pair)] += seam["shared_pixels"] * np.array(
                [[1, -1], [-1, 1]]
            )
            rhs[pair] += (
                seam["shared_pixels"] * seam["mean_difference"] * np.array([-1, 1])
            )
        for index, row, correction in zip(
            row_by_tile, matrix, np.linalg.solve(matrix, rhs), strict=True
        ):
            key = {"mosaic_id": mosaic_id, "tile_index": index}
            corrections.append(
                {**key, "neighbours": (row < 0).sum(), "correction": correction}
            )
    return corrections
