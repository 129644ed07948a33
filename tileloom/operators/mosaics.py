"""Represent mosaics of any size as tables of square blocks.

Matching tiles to the pixels they cover is a range join. Splitting every tile along a fixed grid turns it into a
group-by on the block key: a large mosaic is distributed across the cluster like many small ones, every pixel is
shuffled once, and empty areas cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, count, desc, expr, sha2

from tileloom.functions.pixels import crops
from tileloom.kernels import raster
from tileloom.kernels.canvas import Canvas
from tileloom.operators.rows import Row, PartitionFunc, map_groups, map_rows, spread
from tileloom.operators.tiles import (
    TILE_KEY,
    TILE_POSITION_COLUMNS,
    current_tiles,
    prefilter_attempts,
    run_model,
)
from tileloom.session import checkpoint
from tileloom.settings import Settings

BLOCK_SIZE = 256
BLOCK_KEY = ["mosaic_id", "block_y", "block_x"]
BLOCK_SUMMARY_COLUMNS = [*BLOCK_KEY, "height", "width", "sample_sum", "sha256"]

# Number of times a block can be downsampled by 2x before it needs pixels from its neighbours.
LEVELS_PER_PASS = BLOCK_SIZE.bit_length() - 1

_PART_COLUMNS = ["part_top", "part_left", "part_height", "part_width"]


def compute_mosaic_extents(tiles: DataFrame) -> DataFrame:
    """Return each mosaic's tile count and extent, measured from the origin to the furthest tile edges."""
    return tiles.groupBy("mosaic_id").agg(
        expr("count(*) AS mosaic_tiles"),
        expr("max(bigint(y) + height) AS mosaic_height"),
        expr("max(bigint(x) + width) AS mosaic_width"),
    )


def split_tiles_by_block(tiles: DataFrame) -> DataFrame:
    """Explode each tile into one row per block it intersects, with that part's bounds relative to the tile."""
    return tiles.selectExpr("*", f"inline({_tile_parts_sql()})")


def crop_tile_parts(tiles: DataFrame, layers: Sequence[str] = ("pixels",)) -> DataFrame:
    """Like `split_tiles_by_block`, but crop the pixel columns to each part before exploding the rows."""
    cropped = tiles.selectExpr("*", f"{_tile_parts_sql()} AS part")
    cropped = cropped.withColumns(
        {layer: crops(layer, "width", "part") for layer in layers}
    )
    array_columns = ", ".join(["part", *layers])
    pieces = cropped.selectExpr(
        f"* EXCEPT ({array_columns})", f"inline(arrays_zip({array_columns}))"
    )
    return pieces.selectExpr("* EXCEPT (part)", "part.*")


def plan_blocks(tiles: DataFrame) -> DataFrame:
    """Return the blocks the tiles cover, with sizes clipped to the mosaic bounds. No pixels are shuffled."""
    blocks = (
        split_tiles_by_block(tiles.select("mosaic_id", *TILE_POSITION_COLUMNS))
        .groupBy(*BLOCK_KEY)
        .agg(count("*").alias("tiles"))
    )
    return with_block_sizes(blocks.join(compute_mosaic_extents(tiles), "mosaic_id"))


def with_block_sizes(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "*",
        f"int(least({BLOCK_SIZE}, mosaic_height - block_y * {BLOCK_SIZE}L)) AS block_height",
        f"int(least({BLOCK_SIZE}, mosaic_width - block_x * {BLOCK_SIZE}L)) AS block_width",
    )


def blend(tiles: DataFrame, blending: str, sigma_ratio: float) -> DataFrame:
    """Blend tiles into blocks with `height`, `width`, `pixels`, `sample_sum` and `sha256`."""
    blend_func = partial(_blend_block, blending=blending, sigma_ratio=sigma_ratio)
    return _map_blocks(crop_tile_parts(tiles), plan_blocks(tiles), blend_func)


def current_tile_positions(attempts: DataFrame) -> DataFrame:
    """Return the `current_tiles` without their pixels, checkpointed."""
    return checkpoint(current_tiles(attempts).drop("pixels"))


def blend_current_attempts(
    attempts: DataFrame,
    blending: str,
    sigma_ratio: float,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Blend the `current_tiles` as `blend` would, but shuffle the pixels once instead of twice.

    Pass a subset of `current_tile_positions` as `positions` to blend only those tiles.
    """
    pieces = crop_tile_parts(prefilter_attempts(attempts))
    positions = current_tile_positions(attempts) if positions is None else positions
    return _map_current_blocks(
        pieces,
        positions,
        partial(_blend_block, blending=blending, sigma_ratio=sigma_ratio),
    )


def assemble_blocks(patches: DataFrame) -> DataFrame:
    """Assemble patches into blocks. Each must lie within one block and have `mosaic_height` and `mosaic_width`."""
    keyed = with_block_sizes(
        patches.selectExpr(
            "*", *(f"int({axis} div {BLOCK_SIZE}) AS block_{axis}" for axis in "yx")
        )
    )
    paste = partial(_blend_block, blending="none", sigma_ratio=None)
    drop_columns = ["y", "x", "block_height", "block_width"]
    blocks = map_groups(keyed, BLOCK_KEY, [], paste, "sample_sum BIGINT", drop_columns)
    return blocks.withColumn("sha256", sha2("pixels", 256))


def enhance_and_blend(attempts: DataFrame, settings: Settings) -> DataFrame:
    """Run the model on each tile in the task that reads it, then blend as in `blend_current_attempts`.

    Each block also gets the moments that compare it with the unenhanced blend over the covered pixels, and
    `failed_tiles`, the number of tiles starting in that block for which the model raised an exception.
    """

    def enhance_tiles(partition: Iterator[Row]) -> Iterator[Row]:
        for tile in run_model(partition, settings.model):
            layers = {
                "before": tile["pixels"],
                "pixels": raster.to_bytes(tile["result"]),
            }
            yield {**tile, **layers, "failed": tile["route"] == "passthrough"}

    def blend_with_metrics(pieces: Iterator[Row]) -> Iterator[Row]:
        coverage_mask = np.zeros((BLOCK_SIZE, BLOCK_SIZE), bool)
        counts = {"failed_tiles": 0}

        def update_metrics(piece: Row) -> Row:
            top, left = _offset_in_block(piece)
            coverage_mask[
                top : top + piece["part_height"], left : left + piece["part_width"]
            ] = True
            counts["failed_tiles"] += piece["failed"] and is_first_piece(piece)
            return piece

        layer_modes = dict.fromkeys(("before", "pixels"), settings.blending)
        block, (before, after) = blend_pieces(
            map(update_metrics, pieces), layer_modes, settings.sigma_ratio
        )
        counts["samples"] = 3 * int(coverage_mask.sum())
        yield {
            **with_pixels(block, after),
            **raster.compute_moments(before, after),
            **counts,
        }

    tiles = prefilter_attempts(spread(attempts, *TILE_KEY))
    pieces = crop_tile_parts(
        map_rows(tiles, enhance_tiles, "before BINARY, failed BOOLEAN"),
        ("before", "pixels"),
    )
    return _map_current_blocks(
        pieces,
        current_tile_positions(attempts),
        blend_with_metrics,
        raster.MOMENT_COLUMNS,
        "failed_tiles BIGINT",
    )


def with_pixels(row: Row, image: np.ndarray) -> Row:
    height, width, _ = image.shape
    return {
        **row,
        "height": height,
        "width": width,
        "pixels": image.tobytes(),
        "sample_sum": raster.sample_sum(image),
    }


def is_first_piece(piece: Row) -> bool:
    """Return True only for a tile's top-left piece, so that tiles spanning several blocks are counted once."""
    return piece["part_top"] == piece["part_left"] == 0


def blend_pieces(
    pieces: Iterable[Row], layer_modes: dict[str, str], sigma_ratio: float | None = None
) -> tuple[Row, list[np.ndarray]]:
    """Blend one block's pieces in tile order. Return the first piece and one image per pixel column and mode."""
    pieces = iter(pieces)
    first = next(pieces)
    bounds = (
        first["block_y"] * BLOCK_SIZE,
        first["block_x"] * BLOCK_SIZE,
        first["block_height"],
        first["block_width"],
    )
    second = next(pieces, None)
    if second is None and len(first["pixels"]) == 3 * bounds[2] * bounds[3]:
        return first, [
            raster.as_image(first[layer], bounds[3]) for layer in layer_modes
        ]
    canvases = {
        layer: Canvas(*bounds, blending, sigma_ratio)
        for layer, blending in layer_modes.items()
    }
    for piece in chain(filter(None, (first, second)), pieces):
        for layer, canvas in canvases.items():
            canvas.add(
                piece["y"],
                piece["x"],
                piece["height"],
                piece["width"],
                np.frombuffer(piece[layer], np.uint8),
            )
    return first, [canvas.finish() for canvas in canvases.values()]


def compute_coverage(tiles: DataFrame) -> DataFrame:
    """Count the pixels in each mosaic covered by no tiles, at least one tile, and at least two tiles.

    Each tile part adds +1 or -1 at its four corners in a 2D difference array, whose prefix sums give the overlap
    depth. Corners are pre-aggregated by position, so the block size bounds each list regardless of the tile count.
    """
    parts = split_tiles_by_block(
        tiles.select("mosaic_id", *TILE_POSITION_COLUMNS)
    ).selectExpr(
        *BLOCK_KEY,
        f"(y % {BLOCK_SIZE} + part_top) % {BLOCK_SIZE} AS top",
        f"(x % {BLOCK_SIZE} + part_left) % {BLOCK_SIZE} AS left",
        "top + part_height AS bottom",
        "left + part_width AS right",
    )
    corners = (
        parts.selectExpr(
            *BLOCK_KEY,
            "stack(4, top, left, 1, top, right, -1, bottom, left, -1, bottom, right, 1) AS (y, x, step)",
        )
        .groupBy(*BLOCK_KEY, "y", "x")
        .agg(F.sum("step").alias("step"))
        .groupBy(*BLOCK_KEY)
        .agg(expr("flatten(collect_list(array(y, x, step))) AS corners"))
    )

    def compute_block_coverage(blocks: Iterator[Row]) -> Iterator[Row]:
        for block in blocks:
            y, x, delta = np.array(block["corners"]).reshape(-1, 3).T
            ys, xs = np.unique(y), np.unique(x)
            depth = np.zeros((len(ys), len(xs)), np.int64)
            depth[ys.searchsorted(y), xs.searchsorted(x)] = delta
            depth = depth.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
            cell_areas = np.outer(np.diff(ys), np.diff(xs))
            covered, overlapped = (
                int(cell_areas[depth >= min_depth].sum()) for min_depth in (1, 2)
            )
            yield {
                **block,
                "covered": covered,
                "overlapped": overlapped,
                "depth": int(depth.max()),
            }

    totals = (
        map_rows(
            corners,
            compute_block_coverage,
            "covered BIGINT, overlapped BIGINT, depth INT",
            ["corners"],
        )
        .groupBy("mosaic_id")
        .agg(
            expr("sum(covered) AS covered"),
            expr("sum(overlapped) AS overlapped"),
            expr("max(depth) AS depth"),
        )
    )
    return totals.join(compute_mosaic_extents(tiles), "mosaic_id").selectExpr(
        "mosaic_id",
        "mosaic_tiles AS tiles",
        "int(mosaic_width) AS width",
        "int(mosaic_height) AS height",
        "covered AS covered_pixels",
        "overlapped AS overlap_pixels",
        "mosaic_width * mosaic_height - covered AS uncovered_pixels",
        "depth AS max_depth",
        "mosaic_width * mosaic_height = covered AS complete",
    )


def compute_seam_differences(tiles: DataFrame) -> DataFrame:
    """Return one row per pair of overlapping tiles, with pixel difference statistics for the overlap.

    A sweep line runs down each block, keeping in memory only the pieces that intersect the current row.
    """

    def compare_overlaps(pieces: Iterator[Row]) -> Iterator[Row]:
        active = []
        for piece in pieces:
            top, left = _offset_in_block(piece)
            image = raster.as_image(piece["pixels"], piece["part_width"]).astype(
                np.int16
            )
            active = [other for other in active if other[1] + len(other[3]) > top]
            for other_index, other_top, other_left, other in active:
                if (
                    other_left < left + image.shape[1]
                    and left < other_left + other.shape[1]
                ):
                    rows = raster.overlap(top, len(image), other_top, len(other))
                    columns = raster.overlap(
                        left, image.shape[1], other_left, other.shape[1]
                    )
                    difference = image[rows[0], columns[0]] - other[rows[1], columns[1]]
                    yield _build_seam_row(
                        piece["mosaic_id"], piece["tile_index"], other_index, difference
                    )
            active.append((piece["tile_index"], top, left, image))

    pieces = crop_tile_parts(tiles).select(
        *BLOCK_KEY, "tile_index", "y", "x", *_PART_COLUMNS, "pixels"
    )
    stats_schema = "tile_a BIGINT, tile_b BIGINT, samples BIGINT, difference BIGINT, distance BIGINT, largest INT"
    return (
        map_groups(
            pieces,
            BLOCK_KEY,
            ["y"],
            compare_overlaps,
            stats_schema,
            [name for name in pieces.columns if name != "mosaic_id"],
        )
        .groupBy("mosaic_id", "tile_a", "tile_b")
        .agg(
            expr("sum(samples) div 3 AS shared_pixels"),
            expr("sum(difference) / sum(samples) AS mean_difference"),
            expr("sum(distance) / sum(samples) AS mean_abs_difference"),
            expr("max(largest) AS max_abs_difference"),
        )
    )


def read_window(
    blocks: DataFrame, top: int, left: int, height: int, width: int
) -> DataFrame:
    """Read the same window from every mosaic it intersects. Pixels are read only from blocks that overlap it."""
    windows = (
        blocks.groupBy("mosaic_id")
        .agg(
            expr(
                f"int(least(max(block_y * {BLOCK_SIZE}L + height) - {top}, {height})) AS window_height"
            ),
            expr(
                f"int(least(max(block_x * {BLOCK_SIZE}L + width) - {left}, {width})) AS window_width"
            ),
        )
        .filter("window_height > 0 AND window_width > 0")
    )
    window_blocks = blocks.filter(
        f"""block_y BETWEEN {top // BLOCK_SIZE} AND {(top + height - 1) // BLOCK_SIZE}
            AND block_x BETWEEN {left // BLOCK_SIZE} AND {(left + width - 1) // BLOCK_SIZE}"""
    ).select(*BLOCK_KEY, "height", "width", "pixels")

    def assemble_window(group: Iterator[Row]) -> Iterator[Row]:
        first = next(group)
        canvas = Canvas(
            top, left, first["window_height"], first["window_width"], "none"
        )
        for block in chain([first], group) if first["pixels"] is not None else ():
            bounds = (
                block["block_y"] * BLOCK_SIZE,
                block["block_x"] * BLOCK_SIZE,
                block["height"],
                block["width"],
            )
            canvas.add(
                *bounds,
                raster.as_image(block["pixels"], block["width"])[
                    canvas.visible(*bounds)
                ],
            )
        yield with_pixels(first, canvas.finish())

    drop_columns = ["block_y", "block_x", "window_height", "window_width"]
    assembled = map_groups(
        windows.join(window_blocks, "mosaic_id", "left"),
        ["mosaic_id"],
        [],
        assemble_window,
        "sample_sum BIGINT",
        drop_columns,
    )
    return assembled.withColumn("sha256", sha2("pixels", 256))


def build_next_overview_levels(blocks: DataFrame, min_size: int) -> DataFrame:
    """Build up to `LEVELS_PER_PASS` more levels from blocks with `level`, `mosaic_height` and `mosaic_width`.

    Each block is repeatedly downsampled by 2x within its partition. A single shuffle, a third of the input size,
    then assembles the patches of all levels into blocks. All-black blocks are omitted.
    """

    def downsample_blocks(partition: Iterator[Row]) -> Iterator[Row]:
        for block in partition:
            image = raster.as_image(block["pixels"], block["width"])
            height = block["mosaic_height"]
            width = block["mosaic_width"]
            for level_offset in range(1, LEVELS_PER_PASS + 1):
                if (
                    max(height, width) <= min_size
                    or not (image := raster.downsample(image)).any()
                ):
                    break
                height, width = height // 2, width // 2
                y = block["block_y"] * BLOCK_SIZE >> level_offset
                x = block["block_x"] * BLOCK_SIZE >> level_offset
                position = {
                    "y": y,
                    "x": x,
                    "block_y": y // BLOCK_SIZE,
                    "block_x": x // BLOCK_SIZE,
                }
                level = {
                    "level": block["level"] + level_offset,
                    "mosaic_height": height,
                    "mosaic_width": width,
                }
                yield with_pixels({**block, **position, **level}, image)

    def merge_patches(patches: Iterator[Row]) -> Iterator[Row]:
        block, (image,) = blend_pieces(patches, {"pixels": "none"})
        yield with_pixels(block, image)

    source_blocks = blocks.select(
        *BLOCK_KEY,
        "level",
        "mosaic_height",
        "mosaic_width",
        "height",
        "width",
        "pixels",
    )
    patches = with_block_sizes(
        map_rows(source_blocks, downsample_blocks, "y INT, x INT")
    )
    drop_columns = ["y", "x", "block_height", "block_width"]
    levels = map_groups(
        patches,
        [*BLOCK_KEY, "level"],
        [],
        merge_patches,
        "sample_sum BIGINT",
        drop_columns,
    )
    return levels.withColumn("sha256", sha2("pixels", 256))


def _tile_parts_sql() -> str:
    """Return a SQL expression for the array of a tile's parts, one per block it intersects."""
    top = f"greatest(row * {BLOCK_SIZE} - y, 0)"
    left = f"greatest(column * {BLOCK_SIZE} - x, 0)"
    part = f"""named_struct('block_y', int(row), 'block_x', int(column),
                            'part_top', int({top}), 'part_left', int({left}),
                            'part_height', int(least((row + 1) * {BLOCK_SIZE} - y, height) - {top}),
                            'part_width', int(least((column + 1) * {BLOCK_SIZE} - x, width) - {left}))"""
    rows = f"sequence(y div {BLOCK_SIZE}, (y - 1L + height) div {BLOCK_SIZE})"
    columns = f"sequence(x div {BLOCK_SIZE}, (x - 1L + width) div {BLOCK_SIZE})"
    return f"flatten(transform({rows}, row -> transform({columns}, column -> {part})))"


def _map_blocks(
    pieces: DataFrame,
    plan: DataFrame,
    func: PartitionFunc,
    *extra_schemas: str,
    within_tile: Sequence[Column] = (),
) -> DataFrame:
    """Apply `func` to the pieces of each planned block.

    Plan rows are unioned with the pieces and sort first in each block, avoiding a join that would reshuffle pixels.
    """
    plan_columns = plan.columns

    def apply_if_planned(rows: Iterator[Row]) -> Iterator[Row]:
        first = next(rows)
        if first["tile_index"] is None:
            metadata = {name: first[name] for name in plan_columns}
            yield from func({**piece, **metadata} for piece in rows)

    piece_columns = [
        name
        for name in pieces.columns
        if name not in (*BLOCK_KEY, "height", "width", "pixels")
    ]
    drop_columns = [*piece_columns, "block_height", "block_width"]
    rows = pieces.unionByName(plan, allowMissingColumns=True)
    order_by = ["tile_index", *within_tile]
    blocks = map_groups(
        rows,
        BLOCK_KEY,
        order_by,
        apply_if_planned,
        ", ".join(["sample_sum BIGINT", *extra_schemas]),
        drop_columns,
    )
    return blocks.withColumn("sha256", sha2("pixels", 256))


def _map_current_blocks(
    pieces: DataFrame, positions: DataFrame, func: PartitionFunc, *extra_schemas: str
) -> DataFrame:
    """Like `_map_blocks` for pieces from multiple attempts, passing `func` only those listed in `positions`.

    Lightweight marker rows identify the current attempts in each block, avoiding a join that would shuffle pixels.
    """

    def filter_current_pieces(rows: Iterator[Row]) -> Iterator[Row]:
        for _, tile_rows in groupby(rows, itemgetter("tile_index")):
            if next(tile_rows)["pixels"] is None:
                yield next(tile_rows)

    markers = split_tiles_by_block(positions).select(
        *BLOCK_KEY, "tile_index", "attempt"
    )
    rows = pieces.unionByName(markers, allowMissingColumns=True)
    order_by = [desc("attempt"), asc_nulls_first("height")]
    return _map_blocks(
        rows,
        plan_blocks(positions),
        lambda block_rows: func(filter_current_pieces(block_rows)),
        *extra_schemas,
        within_tile=order_by,
    )


def _blend_block(
    pieces: Iterator[Row], blending: str, sigma_ratio: float | None
) -> Iterator[Row]:
    block, (image,) = blend_pieces(pieces, {"pixels": blending}, sigma_ratio)
    yield with_pixels(block, image)


def _offset_in_block(piece: Row) -> tuple[int, int]:
    return (piece["y"] + piece["part_top"]) % BLOCK_SIZE, (
        piece["x"] + piece["part_left"]
    ) % BLOCK_SIZE


def _build_seam_row(
    mosaic_id: int, index: int, other_index: int, difference: np.ndarray
) -> Row:
    abs_difference = np.abs(difference)
    return {
        "mosaic_id": mosaic_id,
        "tile_a": min(index, other_index),
        "tile_b": max(index, other_index),
        "samples": difference.size,
        "difference": int(difference.sum()) * (1 if index < other_index else -1),
        "distance": int(abs_difference.sum()),
        "largest": int(abs_difference.max()),
    }
