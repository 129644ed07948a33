"""Whole-image operators: file validation, tiling and reassembly."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, sha2, when

from tileloom.functions.grids import Grid, grid_fits
from tileloom.functions.headers import file_extension, picture_header
from tileloom.kernels import png, raster
from tileloom.kernels.decoding import open_image
from tileloom.operators.inspection import open_inspected, inspect_files
from tileloom.operators.rows import (
    Row,
    map_groups,
    map_rows,
    with_column_evaluated_once,
)
from tileloom.settings import Settings
from tileloom.sinks.files import PAYLOAD_SCHEMA, pack
from tileloom.store import Store

Shape = tuple[int, int, int]
Encoder = Callable[[Iterable[np.ndarray], Shape], Iterable[bytes]]

PART_BYTES = 8 << 20
TILE_COLUMNS = "tile_index INT, x INT, y INT, width INT, height INT, pixels BINARY"


def with_headers(files: DataFrame) -> DataFrame:
    """Add container, width, height, colour_mode and georeferenced columns, all null if the header is unreadable."""
    return with_column_evaluated_once(
        files, "header", picture_header("content")
    ).selectExpr("* EXCEPT (header)", "header.*")


def validate_headers(files: DataFrame, settings: Settings) -> DataFrame:
    """Add header metadata, tile settings and a validation `verdict`, without decoding any pixels.

    The verdict is the first match among "missing", "format", "unreadable", "size", "overlap" (the
    image's tiles would be no larger than their overlap) and "valid".
    """
    verdict = (
        when(isnull("content"), "missing")
        .when(~col("extension").isin(*settings.formats), "format")
        .when(
            isnull("container") | ~col("container").isin(*readable_formats(settings)),
            "unreadable",
        )
        .otherwise(coalesce(shape_rejection_reason(settings), lit("valid")))
    )
    metadata_columns = {
        "extension": file_extension("path"),
        **tile_setting_columns(settings),
    }
    return (
        with_headers(files).withColumns(metadata_columns).withColumn("verdict", verdict)
    )


def readable_formats(settings: Settings) -> tuple[str, ...]:
    """Return the container formats accepted regardless of file name. BMP requires "bmp" in `settings.formats`."""
    return (
        ("PNG", "TIFF", "JPEG", "BMP")
        if "bmp" in settings.formats
        else ("PNG", "TIFF", "JPEG")
    )


def shape_rejection_reason(settings: Settings) -> Column:
    """Return the rejection reason for an image's `height` and `width`: "size", "overlap", or null if valid."""
    invalid_size = expr(
        f"least(width, height) < {settings.min_size} OR greatest(width, height) > {settings.max_size}"
    )
    return when(invalid_size, "size").when(~grid_fits(settings.edge), "overlap")


def tile_setting_columns(settings: Settings) -> dict[str, Column]:
    """Return the settings that can vary per image as literal columns."""
    return {
        name: lit(getattr(settings, name))
        for name in ("tile_size", "overlap", "blending")
    }


def inspect_valid_files(
    validated: DataFrame, scratch: Store, verified: str = "false"
) -> DataFrame:
    """Run `inspect_files` on files with a "valid" verdict, marking any found to be undecodable as "corrupt"."""
    inspected = inspect_files(validated, scratch, "verdict = 'valid'", verified)
    return inspected.withColumn(
        "verdict", expr("if(corrupt, 'corrupt', verdict)")
    ).drop("corrupt")


def decode_pictures(
    files: DataFrame, scratch: Store, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Replace the `content` of inspected files with RGB `pixels`, dropping corrupt files.

    The input must have `height` and `width`. A large image is split into several rows of complete scanlines,
    each starting at scanline `y`. Each image's last row holds the `sha256` of the whole image.
    """

    def decode_partition(partition: Iterator[Row]) -> Iterator[Row]:
        for file in partition:
            if (bands := open_inspected(file["content"], scratch)) is None:
                continue
            part_height, digest = (
                max(part_bytes // (3 * file["width"]), 1),
                hashlib.sha256(),
            )
            y_offsets = range(0, file["height"], part_height)
            for y, part in zip(
                y_offsets,
                raster.iter_row_ranges(
                    bands, [(y, y + part_height) for y in y_offsets]
                ),
                strict=True,
            ):
                pixels = raster.to_bytes(part)
                digest.update(pixels)
                yield {
                    **file,
                    "y": y,
                    "pixels": pixels,
                    "sha256": digest.hexdigest() if y == y_offsets[-1] else None,
                }

    return map_rows(
        files, decode_partition, "y INT, pixels BINARY, sha256 STRING", ["content"]
    )


def split_pictures_into_tiles(
    pictures: DataFrame, key: str, edge_mode: str, scratch: Store
) -> DataFrame:
    """Decode and tile each inspected file in a single task, returning one row per tile. Corrupt files are dropped."""

    def decode_and_tile(partition: Iterator[Row]) -> Iterator[Row]:
        for picture in partition:
            if (bands := open_inspected(picture["content"], scratch)) is not None:
                for tile in cut(picture, bands, Grid.of(picture, edge_mode)):
                    samples = np.frombuffer(tile["pixels"], np.uint8)
                    yield {**tile, "sample_sum": raster.sample_sum(samples)}

    inputs = pictures.select(key, "content", "height", "width", "tile_size", "overlap")
    tiles = map_rows(
        inputs,
        decode_and_tile,
        f"{TILE_COLUMNS}, sample_sum BIGINT",
        ["content", "tile_size", "overlap"],
    )
    return tiles.withColumn("sha256", sha2("pixels", 256))


def cut(picture: Row, bands: Iterable[np.ndarray], grid: Grid) -> Iterator[Row]:
    """Yield each tile with the fields of `picture`, in index order. Only one row of tiles is held in memory."""
    tile_size, indexes = grid.side, count()
    for y, rows in zip(
        grid.ys,
        raster.iter_row_ranges(bands, ((y, y + tile_size) for y in grid.ys)),
        strict=True,
    ):
        for x in grid.xs:
            tile = rows[:, x : x + tile_size]
            bounds = {"x": x, "y": y, "width": tile.shape[1], "height": tile.shape[0]}
            yield {
                **picture,
                "tile_index": next(indexes),
                **bounds,
                "pixels": raster.to_bytes(tile),
            }


def assemble_pictures(
    patches: DataFrame, keys: Sequence[str], channels: int, scratch: Store | None = None
) -> DataFrame:
    """Assemble patches into one row per image with `height`, `width`, `sha256` and, if `scratch` is set, `png`.

    Patches must have `y`, `x`, `width`, `pixels`, `picture_height` and `picture_width`. Hashing and PNG encoding
    are inherently sequential, so each image is streamed through a single task, one band at a time.
    """

    def assemble_picture(group: Iterator[Row]) -> Iterator[Row]:
        first = next(group)
        shape = first["picture_height"], first["picture_width"], channels
        images = (
            (
                patch["y"],
                patch["x"],
                raster.as_image(patch["pixels"], patch["width"], channels),
            )
            for patch in chain([first], group)
        )
        sha256, payload = hash_and_encode(
            raster.bands(images, shape), shape, png.encode, scratch
        )
        yield {
            **first,
            "height": shape[0],
            "width": shape[1],
            "sha256": sha256,
            "png": payload,
        }

    patch_columns = ["y", "x", "width", "pixels", "picture_height", "picture_width"]
    extra_schema = "height INT, width INT, sha256 STRING" + (
        f", png {PAYLOAD_SCHEMA}" if scratch else ""
    )
    return map_groups(
        patches.select(*keys, *patch_columns),
        keys,
        ["y", "x"],
        assemble_picture,
        extra_schema,
        patch_columns,
    )


def hash_and_encode(
    bands: Iterable[np.ndarray], shape: Shape, encode: Encoder, scratch: Store | None
) -> tuple[str, Row | None]:
    """Compute the SHA-256 of an image's samples and, if `scratch` is set, its encoded payload, in a single pass."""
    digest = hashlib.sha256()

    def hash_bands() -> Iterator[np.ndarray]:
        for band in bands:
            digest.update(band)
            yield band

    if scratch is None:
        deque(hash_bands(), maxlen=0)
        return digest.hexdigest(), None
    payload = pack(encode(hash_bands(), shape), scratch)
    return digest.hexdigest(), payload


def verify_written_files(
    written: DataFrame,
    store: Store,
    path_column: str,
    extract_metadata: Callable[[bytes], Row] | None = None,
    extra_schema: str = "",
) -> DataFrame:
    """Decode the output of `write_files`, adding dimensions, `file_bytes`, `sha256` and `extract_metadata` fields.

    A failed write or an undecodable file fails the task so that Spark retries it.
    """

    def verify_partition(partition: Iterator[Row]) -> Iterator[Row]:
        for row in partition:
            if row["store_error"]:
                raise OSError(row["store_error"])
            content = store.read(row[path_column])
            if (bands := open_image(content)) is None:
                raise OSError(f"{row[path_column]} does not read back")
            digest, height = hashlib.sha256(), 0
            for band in bands:
                digest.update(np.ascontiguousarray(band))
                height = height + band.shape[0]
                width = band.shape[1]
            metadata = {
                "height": height,
                "width": width,
                "file_bytes": len(content),
                "sha256": digest.hexdigest(),
            }
            yield {
                **row,
                **metadata,
                **(extract_metadata(content) if extract_metadata else {}),
            }

    metadata_schema = "height INT, width INT, file_bytes BIGINT, sha256 STRING"
    return map_rows(
        written,
        verify_partition,
        f"{metadata_schema}, {extra_schema}" if extra_schema else metadata_schema,
    )
