"""Select the latest complete attempt for each tile, and apply filters and models to tile rows."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sha2

from tileloom.functions.pixels import is_complete
from tileloom.kernels import filters
from tileloom.kernels.raster import as_image, sample_sum
from tileloom.models.registry import TileModel, load_model
from tileloom.operators.rows import Row, PartitionFunc, map_rows, first_row_per_key
from tileloom.settings import ModelSettings

TILE_KEY = ["mosaic_id", "tile_index"]
TILE_POSITION_COLUMNS = ["x", "y", "width", "height"]

# Tiles are buffered by shape until a batch is full; above this many shapes, the oldest partial batch is flushed.
_MAX_PENDING_SHAPES = 32


def current_tiles(attempts: DataFrame) -> DataFrame:
    """Return each tile's latest attempt whose byte count matches its dimensions."""
    return first_row_per_key(
        _filter_complete_attempts(attempts), TILE_KEY, "attempt DESC"
    )


def prefilter_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate complete attempts per partition, without a shuffle. Keeps all current and some superseded ones."""

    def deduplicate_partition(partition: Iterator[Row]) -> Iterator[Row]:
        latest_attempts: dict[tuple, int] = {}
        for tile in partition:
            key = tile["mosaic_id"], tile["tile_index"]
            if key not in latest_attempts or tile["attempt"] > latest_attempts[key]:
                latest_attempts[key] = tile["attempt"]
                yield tile

    return map_rows(_filter_complete_attempts(attempts), deduplicate_partition)


def measure_attempts(attempts: DataFrame) -> DataFrame:
    """Return one row per attempt with its `copies` and byte counts. Only corrupt attempts keep their data, in `damaged`."""
    with_sizes = attempts.selectExpr(
        "*",
        "try_multiply(bigint(width) * height, 3) AS expected_bytes",
        "bigint(length(pixels)) AS actual_bytes",
    )
    damaged_row_sql = f"if(actual_bytes = expected_bytes, NULL, struct({', '.join(TILE_POSITION_COLUMNS)}, written_at, pixels))"
    return with_sizes.groupBy(
        *TILE_KEY, "attempt", "expected_bytes", "actual_bytes"
    ).agg(count("*").alias("copies"), expr(f"first({damaged_row_sql}) AS damaged"))


def classify_attempts(attempt_stats: DataFrame) -> DataFrame:
    """Add a `verdict` to the output of `measure_attempts`: "no_pixels", "wrong_size", "superseded" or "current"."""
    latest_attempts = (
        attempt_stats.filter("actual_bytes = expected_bytes")
        .groupBy(*TILE_KEY)
        .agg(F.max("attempt").alias("best"))
    )
    verdict_sql = """CASE WHEN actual_bytes IS NULL THEN 'no_pixels'
                      WHEN actual_bytes IS DISTINCT FROM expected_bytes THEN 'wrong_size'
                      WHEN attempt < best THEN 'superseded' ELSE 'current' END"""
    return (
        attempt_stats.join(latest_attempts, TILE_KEY, "left")
        .withColumn("verdict", expr(verdict_sql))
        .drop("best")
    )


def filter_tiles(
    tiles: DataFrame, tile_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace each tile's pixels with the output of `tile_filter`."""

    def apply_filter(partition: Iterator[Row]) -> Iterator[Row]:
        for tile in partition:
            yield {
                **tile,
                "result": tile_filter(as_image(tile["pixels"], tile["width"])),
            }

    return _replace_pixels(tiles, apply_filter)


def median_until_stable(tiles: DataFrame, max_passes: int) -> DataFrame:
    """Median-filter each tile until convergence or `max_passes`; `passes` counts the passes that changed pixels."""

    def apply_median(partition: Iterator[Row]) -> Iterator[Row]:
        for tile in partition:
            image = as_image(tile["pixels"], tile["width"])
            passes = 0
            while passes < max_passes and not np.array_equal(
                filtered := filters.median(image), image
            ):
                image, passes = filtered, passes + 1
            yield {
                **tile,
                "result": image,
                "passes": passes,
                "settled": passes < max_passes,
            }

    return _replace_pixels(tiles, apply_median, "passes INT", "settled BOOLEAN")


def infer_tiles(tiles: DataFrame, model: ModelSettings) -> DataFrame:
    """Replace each tile's pixels with the model output, and add `route` and `error` from `run_model`."""
    return _replace_pixels(
        tiles,
        lambda partition: run_model(partition, model),
        "route STRING",
        "error STRING",
    )


def run_model(tiles: Iterable[Row], settings: ModelSettings) -> Iterator[Row]:
    """Run a model on batches of same-shaped tiles, adding `result`, `route`, `error` and `model_seconds`.

    The route is "batch" normally, "single" if the batch failed but a single-tile retry succeeded, and "passthrough"
    if the retry also failed, leaving the pixels unchanged. No tiles are dropped, but their order may change.
    """
    model, pending_by_shape = load_model(settings), {}
    for tile in tiles:
        shape = tile["height"], tile["width"]
        pending_by_shape.setdefault(shape, []).append(tile)
        if len(pending_by_shape[shape]) == settings.batch_size:
            yield from _run_batch(model, pending_by_shape.pop(shape), "batch")
        elif len(pending_by_shape) > _MAX_PENDING_SHAPES:
            yield from _run_batch(
                model, pending_by_shape.pop(next(iter(pending_by_shape))), "batch"
            )
    for batch in pending_by_shape.values():
        yield from _run_batch(model, batch, "batch")


def _filter_complete_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.filter(is_complete("pixels", "height", "width")).select(
        *TILE_KEY, "attempt", *TILE_POSITION_COLUMNS, "pixels"
    )


def _run_batch(model: TileModel, batch: list[Row], route: str) -> list[Row]:
    images = [as_image(tile["pixels"], tile["width"]) for tile in batch]
    start_time, error = time.perf_counter(), None
    try:
        results = list(model(list(images)))
        if [(result.shape, result.dtype) for result in results] != [
            (image.shape, image.dtype) for image in images
        ]:
            raise ValueError(
                "the model returned the wrong number, shape or type of tiles"
            )
    except Exception as exc:
        if route == "batch":
            return [
                row for tile in batch for row in _run_batch(model, [tile], "single")
            ]
        results, route, error = images, "passthrough", f"{type(exc).__name__}: {exc}"
    run_metadata = {
        "route": route,
        "error": error,
        "model_seconds": (time.perf_counter() - start_time) / len(batch),
    }
    return [
        {**tile, **run_metadata, "result": result}
        for tile, result in zip(batch, results, strict=True)
    ]


def _replace_pixels(
    tiles: DataFrame, func: PartitionFunc, *added_ddl: str
) -> DataFrame:
    """Replace each tile's pixels with the `result` from `func`, and add change statistics and a checksum."""

    def apply_with_stats(partition: Iterator[Row]) -> Iterator[Row]:
        for tile in func(partition):
            before = as_image(tile["pixels"], tile["width"])
            after = np.ascontiguousarray(tile["result"])
            num_changed = int(np.count_nonzero(after != before))
            yield {
                **tile,
                "pixels": after.tobytes(),
                "changed_samples": num_changed,
                "sample_sum": sample_sum(after),
            }

    updated_tiles = map_rows(
        tiles,
        apply_with_stats,
        ", ".join([*added_ddl, "changed_samples BIGINT", "sample_sum BIGINT"]),
    )
    return updated_tiles.withColumn("sha256", sha2("pixels", 256))
