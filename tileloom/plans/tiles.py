"""Jobs that process the `tiles` table. Each tile is filtered independently, using its latest complete attempt.

The filtering jobs write the output tiles with their positions. For each tile, they return the number of
`changed_samples` and the `sample_sum` and `sha256` of the output RGB bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tileloom.kernels import filters
from tileloom.operators.rows import spread
from tileloom.operators.tiles import (
    TILE_KEY,
    classify_attempts,
    current_tiles,
    filter_tiles,
    infer_tiles,
    measure_attempts,
    median_until_stable,
)
from tileloom.session import checkpoint
from tileloom.settings import ModelSettings
from tileloom.sources.tables import read_table
from tileloom.workspace import Workspace

_CHANGE_COLUMNS = ["changed_samples", "sample_sum", "sha256"]
_STENCIL = ModelSettings("stencil")
_STENCIL16 = ModelSettings("stencil16")


def validate_tiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate each attempt's pixel data, write the current tiles and quarantine corrupt attempts.

    Returns one row per attempt with its `verdict`. Writes the `current_tiles` and `damaged_tiles` tables.
    """
    workspace = Workspace(spark, output_root)
    attempts = read_table(spark, data_dir, "tiles")
    workspace.table("current_tiles").replace(current_tiles(attempts))
    classified = classify_attempts(checkpoint(measure_attempts(attempts)))
    corrupt = classified.filter("damaged IS NOT NULL").selectExpr(
        *TILE_KEY, "attempt", "damaged.*", "verdict AS reason"
    )
    workspace.table("damaged_tiles").replace(corrupt)
    return classified.select(
        *TILE_KEY, "attempt", "copies", "expected_bytes", "actual_bytes", "verdict"
    )


def denoise_tiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Remove dead and hot pixels from every tile with a 3x3 median filter."""
    tiles = filter_tiles(_read_current_tiles(spark, data_dir), filters.median)
    return (
        Workspace(spark, output_root)
        .publish("denoised_tiles", tiles)
        .select(*TILE_KEY, *_CHANGE_COLUMNS)
    )


def blur_tiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Smooth every tile with the radius-2 Gaussian blur used by the unsharp mask."""
    tiles = filter_tiles(_read_current_tiles(spark, data_dir), filters.blur)
    return (
        Workspace(spark, output_root)
        .publish("blurred_tiles", tiles)
        .select(*TILE_KEY, *_CHANGE_COLUMNS)
    )


def sharpen_tiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Sharpen every tile with an unsharp mask (radius 2, strength 150%, threshold 3)."""
    tiles = filter_tiles(_read_current_tiles(spark, data_dir), filters.sharpen)
    return (
        Workspace(spark, output_root)
        .publish("sharpened_tiles", tiles)
        .select(*TILE_KEY, *_CHANGE_COLUMNS)
    )


def enhance_tiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the built-in enhancer on every tile: a median filter followed by an unsharp mask."""
    tiles = filter_tiles(_read_current_tiles(spark, data_dir), filters.enhance)
    return (
        Workspace(spark, output_root)
        .publish("enhanced_tiles", tiles)
        .select(*TILE_KEY, *_CHANGE_COLUMNS)
    )


def denoise_until_stable(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_passes: int = 10,
) -> DataFrame:
    """Remove persistent noise by repeating the median filter on each tile until it converges.

    `passes` counts the passes that changed the tile. A tile is `settled` if it needed fewer than `max_passes`.
    """
    tiles = median_until_stable(_read_current_tiles(spark, data_dir), max_passes)
    published = Workspace(spark, output_root).publish("settled_tiles", tiles)
    return published.select(*TILE_KEY, "passes", "settled", *_CHANGE_COLUMNS)


def infer_tiles_batched(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    model: ModelSettings = _STENCIL,
) -> DataFrame:
    """Run batch inference on all tiles. The default model is a small placeholder network with fixed weights."""
    tiles = infer_tiles(_read_current_tiles(spark, data_dir), model)
    return (
        Workspace(spark, output_root)
        .publish("inferred_tiles", tiles)
        .select(*TILE_KEY, *_CHANGE_COLUMNS)
    )


def infer_tiles_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    model: ModelSettings = _STENCIL16,
) -> DataFrame:
    """Run a model that may fail on some tiles, and report which were retried individually or passed through unchanged.

    `route` is "batch", "single" or "passthrough". Only "passthrough" rows have an `error`. No tiles are dropped.
    """
    tiles = infer_tiles(_read_current_tiles(spark, data_dir), model)
    published = Workspace(spark, output_root).publish("inferred_tiles", tiles)
    return published.selectExpr(
        *TILE_KEY, "route = 'passthrough' AS passthrough", "route", "error", "sha256"
    )


def _read_current_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = read_table(spark, data_dir, "tiles")
    return spread(current_tiles(attempts), *TILE_KEY, scan=attempts)
