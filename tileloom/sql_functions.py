"""Spark SQL functions for tiling images.

    SELECT file_id, tile.*
    FROM image_files, LATERAL picture_header(content) AS header,
         LATERAL tile_grid(header.height, header.width, 512, 32) AS tile

The table functions are defined in SQL, so Spark inlines these lateral joins into the upstream scan. They need
no join, shuffle or Python at runtime.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from tileloom.functions.grids import valid_grid_sql, grid_sql
from tileloom.functions.headers import header_sql
from tileloom.functions.pixels import is_complete_sql, crops_sql
from tileloom.functions.sql import let
from tileloom.kernels import filters, raster
from tileloom.session import ship_package
from tileloom.settings import DEFAULT_SETTINGS, EDGE_RULES, Settings

_TILE_POSITION_SCHEMA = "tile_index INT, y INT, x INT, height INT, width INT"


def register_sql_functions(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Register the functions below in the session. Defaults for `tile_size`, `overlap` and `edge` come from `settings`.

    Table functions:
        picture_header(content)                  container, width, height, colour_mode and georeferenced; no row if
                                                 the header cannot be parsed
        tile_starts(length, tile_size, overlap, edge)
                                                 index (`place`) and offset (`start`) of each tile along one axis
        tile_grid(height, width, tile_size, overlap, edge)
                                                 tile_index, y, x, height and width of each tile, in row-major order
        cut_tiles(pixels, height, width, tile_size, overlap, edge)
                                                 the `tile_grid` columns plus each tile's RGB `pixels`; no rows if
                                                 the byte length does not match the dimensions

    Scalar functions:
        grid_fits(height, width, tile_size, overlap, edge)
                                                 whether the overlap leaves a positive stride
        enhance_pixels(pixels, width)            RGB bytes with the built-in filter applied

    A null size returns no rows. An invalid grid raises an error, so filter by `grid_fits` first.
    """
    tiling_params = f"""tile_size INT DEFAULT {settings.tile_size}, overlap INT DEFAULT {settings.overlap},
                  edge STRING DEFAULT '{settings.edge}'"""
    grid_params = f"height INT, width INT, {tiling_params}"
    is_valid = (
        "CASE edge "
        + " ".join(f"WHEN '{edge}' THEN {valid_grid_sql(edge)}" for edge in EDGE_RULES)
        + " ELSE false END"
    )
    grid_by_edge = (
        "CASE edge "
        + " ".join(f"WHEN '{edge}' THEN {grid_sql(edge)}" for edge in EDGE_RULES)
        + " END"
    )
    error_prefix = "format_string('no %s grid of %d by %d has tiles of %d that overlap by %d', edge, height, width, "
    grid = f"if(NOT {is_valid}, raise_error({error_prefix} tile_size, overlap)), {grid_by_edge})"
    bbox = """named_struct('tile_index', row * size(grid.xs) + column, 'part_top', y, 'part_left', x,
                            'part_height', least(grid.side, height - y), 'part_width', least(grid.side, width - x))"""
    bboxes = let(
        "grid",
        grid,
        f"flatten(transform(grid.ys, (y, row) -> transform(grid.xs, (x, column) -> {bbox})))",
    )
    tile = "struct(part.tile_index, part.part_top, part.part_left, part.part_height, part.part_width, crop)"
    tiles = let(
        "parts",
        bboxes,
        f"zip_with(parts, {crops_sql('pixels', 'width', 'parts')}, (part, crop) -> {tile})",
    )

    definitions = [
        f"""picture_header(content BINARY)
            RETURNS TABLE (container STRING, width INT, height INT, colour_mode STRING, georeferenced BOOLEAN)
            RETURN SELECT inline(array_compact(array({header_sql("content")})))""",
        f"""tile_starts(length INT, {tiling_params}) RETURNS TABLE (place INT, start INT)
            RETURN SELECT posexplode({let("height", "length", let("width", "length", grid))}.xs)""",
        f"tile_grid({grid_params}) RETURNS TABLE ({_TILE_POSITION_SCHEMA}) RETURN SELECT inline({bboxes})",
        f"""cut_tiles(pixels BINARY, {grid_params}) RETURNS TABLE ({_TILE_POSITION_SCHEMA}, pixels BINARY)
            RETURN SELECT inline(if({is_complete_sql("pixels", "height", "width")}, {tiles}, NULL))""",
        f"grid_fits({grid_params}) RETURNS BOOLEAN RETURN {is_valid}",
    ]
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    ship_package(spark)
    spark.udf.register("enhance_pixels", arrow_udf(_enhance_pixels, "BINARY"))


def _enhance_pixels(pixels: pa.Array, widths: pa.Array) -> pa.Array:
    def enhance(content: bytes | None, width: int | None) -> bytes | None:
        has_complete_rows = (
            content and width and width > 0 and len(content) % (3 * width) == 0
        )
        return (
            filters.enhance(raster.as_image(content, width)).tobytes()
            if has_complete_rows
            else None
        )

    return pa.array(map(enhance, pixels.to_pylist(), widths.to_pylist()), pa.binary())
