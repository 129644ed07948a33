"""Compare two stored mosaic versions at full resolution."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tileloom.functions.quality import psnr, squared_error, ssim, sum_moments
from tileloom.kernels import raster
from tileloom.operators.mosaics import BLOCK_SIZE, BLOCK_KEY, with_block_sizes
from tileloom.operators.rows import Row, map_rows
from tileloom.session import shuffle_partitions

_EXTENT_COLUMNS = ["mosaic_height", "mosaic_width"]


def compare_mosaics(
    first: DataFrame, second: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Compute the common extent, changed sample count, PSNR and SSIM for each mosaic present in both versions.

    Blocks missing from a version are treated as black. The blocks to compare and their crop sizes are determined
    from metadata alone. For two bucketed tables, pass `num_buckets` to co-partition that metadata with the
    tables and avoid shuffling pixel data.
    """
    pairs = _join_block_pairs(first, second, num_buckets)
    return (
        map_rows(
            pairs,
            _sums,
            f"{raster.MOMENT_COLUMNS}, changed BIGINT",
            ["first", "second"],
        )
        .groupBy("mosaic_id", *_EXTENT_COLUMNS)
        .agg(*sum_moments(), F.sum("changed").alias("changed_samples"))
        .withColumn("samples", expr("try_multiply(mosaic_height * mosaic_width, 3)"))
        .withColumns(
            {"height": expr("int(mosaic_height)"), "width": expr("int(mosaic_width)")}
        )
        .withColumns(
            {"squared_error": squared_error(), "psnr_db": psnr(), "ssim": ssim()}
        )
        .select(
            "mosaic_id",
            "height",
            "width",
            "samples",
            "changed_samples",
            "squared_error",
            "psnr_db",
            "ssim",
        )
    )


def locate_changes(
    first: DataFrame,
    second: DataFrame,
    num_buckets: int | None = None,
    tolerance: int = 0,
) -> DataFrame:
    """Find blocks in the common extent (see `compare_mosaics`) where a sample differs by more than `tolerance`.

    Each row has the `changed_samples` count, the `largest_change`, and the bounding box of the changes as `y`,
    `x`, `height` and `width` in mosaic coordinates.
    """
    diff_schema = "y BIGINT, x BIGINT, height INT, width INT, changed_samples BIGINT, largest_change INT"
    pairs = _join_block_pairs(first, second, num_buckets).select(
        *BLOCK_KEY, "block_height", "block_width", "first", "second"
    )
    return map_rows(
        pairs,
        partial(_diff_blocks, tolerance=tolerance),
        diff_schema,
        pairs.columns[len(BLOCK_KEY) :],
    )


def _join_block_pairs(
    first: DataFrame, second: DataFrame, num_buckets: int | None
) -> DataFrame:
    first_extents, second_extents = (
        version.select("mosaic_id", *_EXTENT_COLUMNS).distinct()
        for version in (first, second)
    )
    min_dimensions = (
        F.min(dimension).alias(dimension) for dimension in _EXTENT_COLUMNS
    )
    common_extents = (
        first_extents.union(second_extents)
        .groupBy("mosaic_id")
        .agg(count("*").alias("versions"), *min_dimensions)
    )
    # Always include block (0, 0) so that an extent that is black in both versions still produces a row.
    block_keys = (
        first.select(BLOCK_KEY)
        .union(second.select(BLOCK_KEY))
        .union(first_extents.selectExpr("mosaic_id", "0", "0"))
    )
    block_keys = block_keys.join(common_extents.filter("versions = 2"), "mosaic_id")
    blocks_to_compare = with_block_sizes(block_keys).filter(
        "block_height > 0 AND block_width > 0"
    )
    pairs = blocks_to_compare.repartition(
        num_buckets or shuffle_partitions(first.sparkSession), *BLOCK_KEY
    ).distinct()
    for name, version in (("first", first), ("second", second)):
        blocks = version.select(*BLOCK_KEY, struct("width", "pixels").alias(name))
        pairs = pairs.join(blocks.hint("merge"), BLOCK_KEY, "left")
    return pairs


def _sums(pairs: Iterator[Row]) -> Iterator[Row]:
    for pair in pairs:
        first, second = _crop_block_pair(pair)
        yield {
            **pair,
            **raster.compute_moments(first, second),
            "changed": np.count_nonzero(first != second),
        }


def _diff_blocks(pairs: Iterator[Row], tolerance: int) -> Iterator[Row]:
    for pair in pairs:
        first, second = _crop_block_pair(pair)
        abs_diff = np.maximum(first, second) - np.minimum(first, second)
        if (change_mask := abs_diff > tolerance).any():
            rows = (
                np.flatnonzero(change_mask.reshape(len(change_mask), -1).any(axis=1))
                + pair["block_y"] * BLOCK_SIZE
            )
            columns = (
                np.flatnonzero(change_mask.any(axis=0).any(axis=1))
                + pair["block_x"] * BLOCK_SIZE
            )
            bbox = {
                "y": rows[0],
                "x": columns[0],
                "height": np.ptp(rows) + 1,
                "width": np.ptp(columns) + 1,
            }
            yield {
                **pair,
                **bbox,
                "changed_samples": np.count_nonzero(change_mask),
                "largest_change": abs_diff.max(),
            }


def _crop_block_pair(pair: Row) -> Iterator[np.ndarray]:
    height = pair["block_height"]
    width = pair["block_width"]
    black_block = np.zeros((height, width, 3), np.uint8)
    for block in (pair["first"], pair["second"]):
        yield (
            raster.as_image(block["pixels"], block["width"])[:height, :width]
            if block
            else black_block
        )
