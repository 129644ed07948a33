"""Batch image enhancement: split into tiles, run inference, blend, compute quality metrics and encode.

By default, the task that reads a file processes it end to end, one row of tiles at a time, without shuffling pixels.
An image large enough to cause a straggler is only decoded and tiled in that task; its tiles are distributed across
the cluster and blended per block. Both paths produce identical bytes, and neither holds a large image in memory.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tileloom.functions.grids import Grid, tile_count, tile_pixels
from tileloom.functions.quality import psnr, ssim
from tileloom.kernels import png, raster
from tileloom.kernels.canvas import Canvas, BufferedCanvas
from tileloom.operators.inspection import open_inspected
from tileloom.operators.mosaics import (
    BLOCK_SIZE,
    BLOCK_KEY,
    blend_pieces,
    is_first_piece,
    crop_tile_parts,
    with_block_sizes,
)
from tileloom.operators.pictures import TILE_COLUMNS, Encoder, cut, hash_and_encode
from tileloom.operators.rows import Row, map_groups, map_rows
from tileloom.operators.tiles import TILE_KEY, run_model
from tileloom.settings import ModelSettings, Settings
from tileloom.sinks.files import (
    MAX_INLINE_BYTES,
    PAYLOAD_SCHEMA,
    try_write_file,
    pack,
    unpack,
)
from tileloom.store import Store

# Below this many tile pixels, the shuffle cost outweighs the benefit of distributing an image.
MIN_DISTRIBUTED_PIXELS = 8_000_000
# Above that minimum, an image is distributed if it exceeds this fraction of the job's per-core workload.
MAX_SHARE_OF_CORE = 0.25

# Metrics recorded per tile and summed per image.
_METRIC_NAMES = ("model_seconds", "failed_tiles", "unsaved_tiles")
_METRIC_COLUMNS = "model_seconds DOUBLE, failed_tiles BIGINT, unsaved_tiles BIGINT"
_DECODE_COLUMNS = f"original {PAYLOAD_SCHEMA}, started_at DOUBLE"
_ENCODE_COLUMNS = f"{raster.MOMENT_COLUMNS}, sha256 STRING, enhanced {PAYLOAD_SCHEMA}, total_seconds DOUBLE"
_INPUT_ONLY_COLUMNS = ["content", "work"]
_IDENTITY_MODEL = ModelSettings("identity")


@dataclass(frozen=True)
class Enhancer:
    """Enhance a DataFrame of images whose inspection results are stored in `scratch`.

    `encoder_for` returns the file encoder for an image row. If `keep_original` is true, the input file is passed
    through as the `original` payload. If `tile_store` is set, every tile is saved there before and after
    inference, under the image's `tile_folder`.
    """

    settings: Settings
    scratch: Store
    encoder_for: Callable[[Row], Encoder] = lambda picture: png.encode
    keep_original: bool = False
    tile_store: Store | None = None

    def apply(self, pictures: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
        """Return one row per decodable image, replacing `content` with the enhanced image and its metrics.

        The input requires a unique `key`, `content`, `height`, `width`, `tile_size`, `overlap` and `blending`.
        If the optional `use_model` column is false, tiles pass through unchanged. Adds `num_tiles`, `psnr_db`,
        `ssim`, `sha256`, the `enhanced` payload, `model_seconds`, `total_seconds`, `failed_tiles` (inference
        errors) and `unsaved_tiles` (failed writes to the tile store).

        `sizes` describes the same images from a source that is cheap to scan, and is passed to `spread_above`.
        """
        edge = self.settings.edge
        threshold = self.spread_above(sizes)
        inputs = pictures.select(
            expr(f"{key} AS mosaic_id"),
            expr("struct(* EXCEPT (content)) AS picture"),
            "content",
            tile_pixels(edge).alias("work"),
        )
        small_inputs = (
            inputs if threshold is None else inputs.filter(f"work <= {threshold}")
        )
        added_schema = f"{_DECODE_COLUMNS}, {_METRIC_COLUMNS}, {_ENCODE_COLUMNS}"
        results = map_rows(
            small_inputs, self._enhance_in_task, added_schema, _INPUT_ONLY_COLUMNS
        )
        if threshold is not None:
            large_inputs = inputs.filter(f"work > {threshold}")
            results = results.unionByName(
                self._enhance_across_cluster(large_inputs, results.columns)
            )
        return (
            results.selectExpr("picture.*", "* EXCEPT (picture, mosaic_id, started_at)")
            .withColumns(
                {
                    "num_tiles": tile_count(edge).cast("int"),
                    "psnr_db": psnr(),
                    "ssim": ssim(),
                }
            )
            .drop(*raster.MOMENTS)
        )

    def spread_above(self, sizes: DataFrame) -> int | None:
        """Return the tile pixel threshold for distributed processing, or None if no image exceeds it."""
        workloads = sizes.select(tile_pixels(self.settings.edge).alias("work"))
        total_pixels, max_pixels = workloads.selectExpr(
            "nvl(sum(double(work)), 0)", "nvl(max(work), 0)"
        ).first()
        if (threshold := self.settings.task_pixels) is None:
            pixels_per_core = (
                total_pixels / sizes.sparkSession.sparkContext.defaultParallelism
            )
            threshold = max(
                MIN_DISTRIBUTED_PIXELS, int(MAX_SHARE_OF_CORE * pixels_per_core)
            )
        return threshold if max_pixels > threshold else None

    def _enhance_in_task(self, rows: Iterator[Row]) -> Iterator[Row]:
        for row, tiles in self._open(rows, MAX_INLINE_BYTES):
            metrics = Counter()
            encoded_row = self._close(row, self._blend_bands(row, tiles, metrics))
            yield {**encoded_row, **metrics}

    def _blend_bands(
        self, row: Row, tiles: Iterator[Row], metrics: Counter
    ) -> Iterator[np.ndarray]:
        """Yield the enhanced image band by band. Memory use depends on width and tile size, but not on overlap.

        Tiles that overlap by more than half are accumulated into running sums and released immediately.
        """
        picture, (height, width, _) = row["picture"], _shape(row)
        grid = Grid.of(picture, self.settings.edge)
        canvas_cls = BufferedCanvas if 2 * picture["overlap"] <= grid.side else Canvas
        bands: dict[int, tuple[Canvas, Canvas | BufferedCanvas]] = {}

        def flush_bands(up_to_y: int) -> Iterator[np.ndarray]:
            for top in [
                top for top in bands if min(top + BLOCK_SIZE, height) <= up_to_y
            ]:
                original, enhanced = (layer.finish() for layer in bands.pop(top))
                metrics.update(self._compare(row, original, enhanced))
                yield enhanced

        while batch := list(islice(tiles, self.settings.model.batch_size)):
            for tile in sorted(self._infer(batch), key=itemgetter("tile_index")):
                yield from flush_bands(tile["y"])
                for top in range(
                    tile["y"] // BLOCK_SIZE * BLOCK_SIZE,
                    tile["y"] + tile["height"],
                    BLOCK_SIZE,
                ):
                    if top not in bands:
                        bounds = top, 0, min(BLOCK_SIZE, height - top), width
                        enhanced = canvas_cls(
                            *bounds, picture["blending"], self.settings.sigma_ratio
                        )
                        bands[top] = Canvas(*bounds, "none"), enhanced
                    bands[top][0].place(
                        tile["y"],
                        tile["x"],
                        raster.as_image(tile["pixels"], tile["width"]),
                    )
                    bands[top][1].place(tile["y"], tile["x"], tile["result"])
                metrics.update({name: tile[name] for name in _METRIC_NAMES})
        yield from flush_bands(height)

    def _enhance_across_cluster(
        self, inputs: DataFrame, result_columns: list[str]
    ) -> DataFrame:
        tiles = map_rows(
            inputs, self._cut, f"{_DECODE_COLUMNS}, {TILE_COLUMNS}", _INPUT_ONLY_COLUMNS
        )
        tiles = map_rows(
            tiles.repartition(*TILE_KEY),
            self._both_layers,
            f"before BINARY, {_METRIC_COLUMNS}",
        )
        pieces = crop_tile_parts(tiles, ("before", "pixels"))
        pieces = with_block_sizes(
            pieces.selectExpr(
                "*", "picture.height mosaic_height", "picture.width mosaic_width"
            )
        )
        blocks = map_groups(
            pieces,
            BLOCK_KEY,
            ["tile_index"],
            self._blend_block,
            raster.MOMENT_COLUMNS,
            ["before"],
        )
        drop_columns = [name for name in blocks.columns if name not in result_columns]
        return map_groups(
            blocks,
            ["mosaic_id"],
            ["block_y", "block_x"],
            self._join_blocks,
            _ENCODE_COLUMNS,
            drop_columns,
        )

    def _cut(self, rows: Iterator[Row]) -> Iterator[Row]:
        """Split images into tiles. The original is staged, never inlined, so each tile carries only a reference."""
        for _, tiles in self._open(rows, max_inline_bytes=0):
            yield from tiles

    def _both_layers(self, tiles: Iterator[Row]) -> Iterator[Row]:
        for tile in self._infer(tiles):
            yield {
                **tile,
                "before": tile["pixels"],
                "pixels": raster.to_bytes(tile["result"]),
            }

    def _blend_block(self, pieces: Iterator[Row]) -> Iterator[Row]:
        metrics = Counter(dict.fromkeys(_METRIC_NAMES, 0))

        def record_metrics(piece: Row) -> Row:
            if is_first_piece(piece):
                metrics.update({name: piece[name] for name in _METRIC_NAMES})
            return piece

        first = next(pieces)
        blend_modes = {"before": "none", "pixels": first["picture"]["blending"]}
        _, (original, enhanced) = blend_pieces(
            map(record_metrics, chain([first], pieces)),
            blend_modes,
            self.settings.sigma_ratio,
        )
        yield {
            **first,
            **metrics,
            **self._compare(first, original, enhanced),
            "pixels": enhanced.tobytes(),
        }

    def _join_blocks(self, blocks: Iterator[Row]) -> Iterator[Row]:
        metrics = Counter()

        def record_and_place(block: Row) -> raster.PlacedImage:
            metrics.update(
                {name: block[name] for name in (*_METRIC_NAMES, *raster.MOMENTS)}
            )
            samples = raster.as_image(block["pixels"], block["block_width"])
            return block["block_y"] * BLOCK_SIZE, block["block_x"] * BLOCK_SIZE, samples

        first = next(blocks)
        encoded_row = self._close(
            first,
            raster.bands(map(record_and_place, chain([first], blocks)), _shape(first)),
        )
        yield {**encoded_row, **metrics}

    def _open(
        self, rows: Iterator[Row], max_inline_bytes: int
    ) -> Iterator[tuple[Row, Iterator[Row]]]:
        """Yield (row, tiles) for each decodable image. Each tile also includes the row's columns."""
        for row in rows:
            row["started_at"] = time.time()
            content = b"".join(unpack(row.pop("content")))
            if (bands := open_inspected(content, self.scratch)) is not None:
                row["original"] = (
                    pack([content], self.scratch, max_inline_bytes)
                    if self.keep_original
                    else None
                )
                yield row, cut(row, bands, Grid.of(row["picture"], self.settings.edge))

    def _infer(self, tiles: Iterable[Row]) -> Iterator[Row]:
        for use_model, tile_group in groupby(
            tiles, lambda tile: tile["picture"].get("use_model", True)
        ):
            for tile in run_model(
                tile_group, self.settings.model if use_model else _IDENTITY_MODEL
            ):
                saved = self.tile_store is None or self._save(tile)
                yield {
                    **tile,
                    "failed_tiles": int(tile["route"] == "passthrough"),
                    "unsaved_tiles": int(not saved),
                }

    def _save(self, tile: Row) -> bool:
        stages = {
            "original": raster.as_image(tile["pixels"], tile["width"]),
            "enhanced": tile["result"],
        }
        for stage, image in stages.items():
            path = f"{tile['picture']['tile_folder']}/tile_{tile['tile_index']:03d}_{stage}.png"
            if try_write_file(
                self.tile_store, path, b"".join(png.encode([image], image.shape))
            ):
                return False
        return True

    def _compare(
        self, row: Row, original: np.ndarray, enhanced: np.ndarray
    ) -> dict[str, int]:
        """Compute the moment sums for an image region, which must start at an even row and column."""
        height, width, _ = _shape(row)
        if height * width > self.settings.halve_metrics_above:
            original = raster.downsample(original)
            enhanced = raster.downsample(enhanced)
        return raster.compute_moments(original, enhanced)

    def _close(self, row: Row, bands: Iterable[np.ndarray]) -> Row:
        sha256, payload = hash_and_encode(
            bands, _shape(row), self.encoder_for(row["picture"]), self.scratch
        )
        return {
            **row,
            "sha256": sha256,
            "enhanced": payload,
            "total_seconds": time.time() - row["started_at"],
        }


def _shape(row: Row) -> tuple[int, int, int]:
    return row["picture"]["height"], row["picture"]["width"], 3
