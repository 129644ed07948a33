"""Export mosaics of any size as TIFF sheets that other tools can open.

Each file is written by a single task, so a mosaic is split into a grid of sheets of bounded size, and a large mosaic
can be written by as many tasks as it has sheets. Grid cells without blocks produce no sheet.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tileloom.kernels import raster, tiff
from tileloom.operators.mosaics import BLOCK_SIZE
from tileloom.operators.rows import Row, map_groups
from tileloom.store import Store

# A task holds an entire sheet in memory: 50 MB at the default side length and 800 MB at the maximum.
SHEET_SIDE, MAX_SHEET_SIDE = 4096, 16384

_SHEET_KEY = ["mosaic_id", "sheet_y", "sheet_x"]
_SHEET_METADATA_SCHEMA = "y BIGINT, x BIGINT, height INT, width INT, georeferenced BOOLEAN, path STRING, sha256 STRING"


def write_sheets(
    blocks_df: DataFrame,
    map_tags_df: DataFrame,
    store: Store,
    folder: str,
    sheet_size: int = SHEET_SIDE,
) -> DataFrame:
    """Write <folder>/<mosaic_id>/<sheet_y>_<sheet_x>.tif for every grid cell that contains a block.

    A sheet covers the bounding box of its blocks, with gaps filled in black. Returns its position in the mosaic, its
    `path` and the `sha256` of its RGB bytes. `map_tags_df` has at most one row per `mosaic_id`; sheets of those
    mosaics get the georeferencing tags, shifted to their own origin. Pixel data is shuffled once.
    """
    if sheet_size % BLOCK_SIZE or not 0 < sheet_size <= MAX_SHEET_SIDE:
        raise ValueError(
            f"a sheet's side must be a multiple of {BLOCK_SIZE}, up to {MAX_SHEET_SIDE}"
        )
    key_exprs = [
        f"int(block_{axis} div {sheet_size // BLOCK_SIZE}) AS sheet_{axis}"
        for axis in "yx"
    ]
    origin_exprs = [f"block_{axis} * {BLOCK_SIZE}L AS {axis}" for axis in "yx"]
    sheet_blocks_df = blocks_df.selectExpr(
        "mosaic_id", *key_exprs, *origin_exprs, "height", "width", "pixels"
    )
    # Union the tags in as one header row per sheet, since a join would shuffle a mosaic's pixels into one partition.
    headers_df = (
        sheet_blocks_df.select(_SHEET_KEY)
        .distinct()
        .join(map_tags_df.select("mosaic_id", "map_tags"), "mosaic_id")
    )
    combined_df = sheet_blocks_df.unionByName(headers_df, allowMissingColumns=True)
    write_sheet = partial(_write, store=store, folder=folder)
    return map_groups(
        combined_df,
        _SHEET_KEY,
        ["y", "x"],
        write_sheet,
        _SHEET_METADATA_SCHEMA,
        ["pixels", "map_tags"],
    )


def _write(rows: Iterator[Row], store: Store, folder: str) -> Iterator[Row]:
    blocks = list(rows)
    map_tags = json.loads(blocks.pop(0)["map_tags"]) if blocks[0]["map_tags"] else []
    top = blocks[0]["y"]
    left = min(block["x"] for block in blocks)
    height = blocks[-1]["y"] + blocks[-1]["height"] - top
    width = max(block["x"] + block["width"] for block in blocks) - left
    digest = hashlib.sha256()
    shape = (height, width, 3)

    def iter_strips() -> Iterator[np.ndarray]:
        patches = (
            (
                row["y"] - top,
                row["x"] - left,
                raster.as_image(row["pixels"], row["width"]),
            )
            for row in blocks
        )
        # Gaps span whole rows of blocks, so all strips except the last have the same height.
        for strip in raster.bands(patches, shape):
            digest.update(strip)
            yield strip

    path = folder + "/{mosaic_id}/{sheet_y}_{sheet_x}.tif".format_map(blocks[0])
    store.write(
        path,
        tiff.encode(
            iter_strips(),
            shape,
            [_shift_map_tag(field, top, left) for field in map_tags],
        ),
    )
    bounds = {"y": top, "x": left, "height": height, "width": width}
    yield {
        **blocks[0],
        **bounds,
        "georeferenced": bool(map_tags),
        "path": path,
        "sha256": digest.hexdigest(),
    }


def _shift_map_tag(field: tiff.Field, top: int, left: int) -> tiff.Field:
    """Adjust a georeferencing tag for a crop starting at row `top` and column `left`."""
    tag, field_type, values = field
    if tag == tiff.TIE_POINT and len(values) % 6 == 0:
        values = (
            (np.reshape(values, (-1, 6)) - [left, top, 0, 0, 0, 0]).ravel().tolist()
        )
    elif tag == tiff.MODEL_TRANSFORMATION and len(values) == 16:
        matrix = np.reshape(values, (4, 4))
        values = (
            np.column_stack([matrix[:, :3], matrix @ [left, top, 0, 1]])
            .ravel()
            .tolist()
        )
    return tag, field_type, values
