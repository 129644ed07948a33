"""Measure the error of tiled enhancement relative to filtering the whole image at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tileloom.functions.grids import tile_grid
from tileloom.kernels import filters, raster
from tileloom.kernels.canvas import blend_area
from tileloom.operators.inspection import open_inspected
from tileloom.operators.rows import Row, map_rows, spread
from tileloom.settings import Settings
from tileloom.store import Store

REGION_SIZE = 2048


def compute_tiling_errors(
    images: DataFrame,
    scratch: Store,
    overlaps: Sequence[int],
    settings: Settings,
    region: int = REGION_SIZE,
) -> DataFrame:
    """Return error metrics for each inspected `file_id` and each overlap smaller than its tile size.

    Images are split into regions, each with a margin that covers all tiles intersecting it. Each region can
    then be compared independently for every overlap, and only its three error metrics need to be aggregated.
    """
    for overlap in overlaps:
        grid = tile_grid("clamped").withField("overlap", lit(overlap))
        images = images.withColumn("overlap", lit(overlap)).withColumn(
            f"grid_{overlap}", grid
        )
    grids = F.filter(
        array(*[f"grid_{overlap}" for overlap in overlaps]),
        lambda grid: grid.overlap < grid.side,
    )
    margin = max(settings.tile_size, filters.ENHANCE_RADIUS)

    def split_into_regions(partition: Iterator[Row]) -> Iterator[Row]:
        for image in partition:
            if (bands := open_inspected(image["content"], scratch)) is None:
                continue
            y_ranges, x_ranges = (
                {
                    start: (max(start - margin, 0), start + region + margin)
                    for start in range(0, image[dim], region)
                }
                for dim in ("height", "width")
            )
            for y, rows in zip(
                y_ranges, raster.iter_row_ranges(bands, y_ranges.values()), strict=True
            ):
                for x, (left, right) in x_ranges.items():
                    window = rows[:, left:right]
                    position = {
                        "y": y,
                        "x": x,
                        "top": y_ranges[y][0],
                        "left": left,
                        "width": window.shape[1],
                    }
                    yield {**image, **position, "pixels": raster.to_bytes(window)}

    def compare_regions(partition: Iterator[Row]) -> Iterator[Row]:
        for window in partition:
            yield from _compare_region(window, region, settings)

    position_columns = ["y", "x", "top", "left", "width"]
    windows = map_rows(
        images.select("file_id", "content", "height", "width", grids.alias("grids")),
        split_into_regions,
        ", ".join(f"{name} INT" for name in position_columns) + ", pixels BINARY",
        ["content", "height"],
    )
    metrics_ddl = (
        "overlap INT, num_tiles INT, changed BIGINT, largest INT, squared BIGINT"
    )
    return (
        map_rows(
            spread(windows, "file_id", "y", "x"),
            compare_regions,
            metrics_ddl,
            [*position_columns, "pixels", "grids"],
        )
        .groupBy("file_id", "overlap", "num_tiles")
        .agg(
            F.sum("changed").alias("changed_samples"),
            F.max("largest").alias("max_difference"),
            F.sum("squared").alias("squared_error"),
        )
    )


def _compare_region(window: Row, region: int, settings: Settings) -> Iterator[Row]:
    """Yield a region's error metrics per overlap. Coordinates are window-relative; shared tiles are filtered once."""
    image = raster.as_image(window["pixels"], window["width"])
    y = window["y"] - window["top"]
    x = window["x"] - window["left"]
    reference = filters.enhance(image)[y : y + region, x : x + region]
    tile_cache, errors = {}, {}
    for grid in window["grids"]:
        tile_size = grid["side"]
        tops = [
            start - window["top"]
            for start in grid["ys"]
            if -tile_size < start - window["y"] < region
        ]
        lefts = [
            start - window["left"]
            for start in grid["xs"]
            if -tile_size < start - window["x"] < region
        ]
        origins = tuple(product(tops, lefts))
        if origins not in errors:
            for top, left in set(origins) - set(tile_cache):
                tile_cache[top, left] = filters.enhance(
                    image[top : top + tile_size, left : left + tile_size]
                )
            tiles = [(*origin, tile_cache[origin]) for origin in origins]
            tiled = blend_area(
                y,
                x,
                *reference.shape[:2],
                tiles,
                settings.blending,
                settings.sigma_ratio,
            )
            diff_mask = tiled != reference
            diffs = np.abs(tiled[diff_mask].astype(np.int64) - reference[diff_mask])
            errors[origins] = {
                "changed": diffs.size,
                "largest": int(diffs.max(initial=0)),
                "squared": int(diffs @ diffs),
            }
        num_tiles = len(grid["ys"]) * len(grid["xs"])
        yield {
            "file_id": window["file_id"],
            "overlap": grid["overlap"],
            "num_tiles": num_tiles,
            **errors[origins],
        }
