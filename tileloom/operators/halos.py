"""Apply neighbourhood filters and convolutional models to whole mosaics using halo exchange.

Each block sends its eight neighbours the border strips that can affect their output, and is then padded with the
strips it receives and filtered. With a bucketed table, only the strips are shuffled, about a ninth of the pixels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, expr, first, sha2, struct

from tileloom.functions.pixels import crops
from tileloom.kernels import raster
from tileloom.kernels.canvas import Canvas
from tileloom.models.registry import load_model
from tileloom.operators.mosaics import BLOCK_SIZE, BLOCK_KEY, with_pixels
from tileloom.operators.rows import Row, PartitionFunc, map_rows
from tileloom.session import shuffle_partitions
from tileloom.settings import ModelSettings

ImageFilter = Callable[[np.ndarray], np.ndarray]

_EXTENT_COLUMNS = ["mosaic_height", "mosaic_width"]
# Side length of the noise patch used to check a model's receptive field, and of the extra padding beyond its halo.
_PROBE_SIZE = 32


def filter_blocks(
    blocks: DataFrame,
    picture_filter: ImageFilter,
    reach: int,
    num_buckets: int | None = None,
) -> DataFrame:
    """Filter each stored mosaic as if it were a single image, and count `changed_samples` per block.

    The filter must map all-black input to black, and its radius must not exceed `reach` pixels. Missing blocks
    are treated as black and are created only if their filtered output is non-zero. `num_buckets` is the bucket
    count of the stored table.
    """
    return _map_with_halos(
        blocks,
        partial(_apply_filter_to_blocks, picture_filter, reach),
        reach,
        num_buckets,
        "full",
    )


def infer_blocks(
    blocks: DataFrame, model: ModelSettings, reach: int, num_buckets: int | None = None
) -> DataFrame:
    """Like `filter_blocks`, for a model with a receptive field radius of at most `reach`, loaded once per worker.

    A model need not map black to black, so missing blocks are black in the input but produce no output. To avoid
    seams, each task first tests the model on random noise and fails if it detects a larger receptive field.
    """
    return _map_with_halos(
        blocks, partial(_infer, model, reach), reach, num_buckets, "left"
    )


def _map_with_halos(
    blocks: DataFrame,
    func: PartitionFunc,
    reach: int,
    num_buckets: int | None,
    join_type: str,
) -> DataFrame:
    if not 1 <= reach <= BLOCK_SIZE:
        raise ValueError(f"reach must be from 1 to {BLOCK_SIZE}")
    strips = _extract_halo_strips(blocks, reach).repartition(
        num_buckets or shuffle_partitions(blocks.sparkSession), *BLOCK_KEY
    )
    extent = first(struct(*_EXTENT_COLUMNS)).alias("extent")
    halos = strips.groupBy(*BLOCK_KEY).agg(extent, collect_list("rim").alias("halo"))
    joined = blocks.select(
        *BLOCK_KEY, *_EXTENT_COLUMNS, "height", "width", "pixels"
    ).join(halos.hint("merge"), BLOCK_KEY, join_type)
    joined = joined.withColumns(
        {dim: coalesce(dim, f"extent.{dim}") for dim in _EXTENT_COLUMNS}
    ).drop("extent")
    stats_schema = "changed_samples BIGINT, sample_sum BIGINT"
    return map_rows(joined, func, stats_schema, ["halo"]).withColumn(
        "sha256", sha2("pixels", 256)
    )


def _extract_halo_strips(blocks: DataFrame, reach: int) -> DataFrame:
    """Return one row per in-bounds neighbour, with its key and the adjacent strip (`rim`) in mosaic coordinates."""
    part_exprs = [
        f"""named_struct('to_y', block_y + {dy}, 'to_x', block_x + {dx},
                         'part_top', {BLOCK_SIZE - reach if dy > 0 else 0},
                         'part_left', {BLOCK_SIZE - reach if dx > 0 else 0},
                         'part_height', least(height, {reach if dy else BLOCK_SIZE}),
                         'part_width', least(width, {reach if dx else BLOCK_SIZE}))"""
        for dy, dx in product((-1, 0, 1), repeat=2)
        if dy or dx
    ]
    in_bounds = " AND ".join(
        f"part.to_{axis} * {BLOCK_SIZE}L BETWEEN 0 AND {dim} - 1"
        for axis, dim in zip("yx", _EXTENT_COLUMNS)
    )
    strip_expr = f"""struct(block_y * {BLOCK_SIZE}L + part.part_top AS y, block_x * {BLOCK_SIZE}L + part.part_left AS x,
                     part.part_width AS width, pixels)"""
    return (
        blocks.withColumn(
            "part", expr(f"filter(array({', '.join(part_exprs)}), part -> {in_bounds})")
        )
        .withColumn("pixels", crops("pixels", "width", "part"))
        .selectExpr(*BLOCK_KEY, *_EXTENT_COLUMNS, "inline(arrays_zip(part, pixels))")
        .selectExpr(
            "mosaic_id",
            *_EXTENT_COLUMNS,
            f"{strip_expr} AS rim",
            "part.to_y AS block_y",
            "part.to_x AS block_x",
        )
    )


def _apply_filter_to_blocks(
    picture_filter: ImageFilter, reach: int, blocks: Iterator[Row]
) -> Iterator[Row]:
    for block in blocks:
        result = _apply_with_halo(
            lambda image: picture_filter(image) if image.any() else image, reach, block
        )
        if block["pixels"] or result["sample_sum"]:
            yield result


def _infer(settings: ModelSettings, reach: int, blocks: Iterator[Row]) -> Iterator[Row]:
    def predict(image: np.ndarray) -> np.ndarray:
        (result,) = load_model(settings)([image])
        if result.shape != image.shape or result.dtype != np.uint8:
            raise ValueError("the model must return bytes in the shape of its input")
        return result

    _validate_receptive_field(predict, reach)
    return map(partial(_apply_with_halo, predict, reach), blocks)


def _validate_receptive_field(predict: ImageFilter, reach: int) -> None:
    """Raise if pixels more than `reach` away affect the model's output on random noise.

    The tolerance is one grey level, since a network's summation order may vary with the input shape.
    """

    def crop_margin(image: np.ndarray, margin: int) -> np.ndarray:
        return np.ascontiguousarray(image[margin:-margin, margin:-margin])

    size = 3 * _PROBE_SIZE + 2 * reach
    noise = np.random.default_rng(0).integers(0, 256, (size, size, 3), np.uint8)
    full_output = crop_margin(predict(noise), _PROBE_SIZE + reach)
    halo_output = crop_margin(predict(crop_margin(noise, _PROBE_SIZE)), reach)
    if np.abs(full_output.astype(int) - halo_output).max() > 1:
        raise ValueError(f"the model looks further than {reach} pixels")


def _apply_with_halo(picture_filter: ImageFilter, reach: int, block: Row) -> Row:
    """Pad a block with its halo, apply the filter and crop the result back to the block.

    The canvas is clipped to the mosaic, so the filter's own border handling takes effect only at mosaic edges.
    """
    y = block["block_y"] * BLOCK_SIZE
    x = block["block_x"] * BLOCK_SIZE
    top, left = max(y - reach, 0), max(x - reach, 0)
    bottom = min(y + BLOCK_SIZE + reach, block["mosaic_height"])
    right = min(x + BLOCK_SIZE + reach, block["mosaic_width"])
    canvas = Canvas(top, left, bottom - top, right - left, "none")
    for patch in [block | {"y": y, "x": x}, *(block["halo"] or ())]:
        if patch["pixels"]:
            canvas.place(
                patch["y"], patch["x"], raster.as_image(patch["pixels"], patch["width"])
            )
    padded = canvas.finish()
    block_slice = np.s_[
        y - top : y - top + BLOCK_SIZE, x - left : x - left + BLOCK_SIZE
    ]
    result = np.ascontiguousarray(picture_filter(padded)[block_slice])
    return with_pixels(block, result) | {
        "changed_samples": np.count_nonzero(result != padded[block_slice])
    }
