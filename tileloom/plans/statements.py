"""Jobs implemented as single SQL statements using the functions in `tileloom.sql_functions`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tileloom.settings import DEFAULT_SETTINGS, Settings
from tileloom.sources.tables import read_table
from tileloom.sql_functions import register_sql_functions

TILE_GRIDS_BY_EDGE_RULE = """
WITH pictures AS (
    SELECT file_id, height, width, edge
    FROM {image_files}, LATERAL picture_header(content), LATERAL explode(array('clamped', 'ragged')) AS rules (edge)
    WHERE least(height, width) >= :min_size AND greatest(height, width) <= :max_size
      AND grid_fits(height, width, edge => edge)
)
SELECT file_id, edge, tile.*
FROM pictures, LATERAL tile_grid(height, width, edge => edge) AS tile
"""

ENHANCED_TILES = """
WITH pictures AS (
    SELECT pair_id, processed, processed_height, processed_width
    FROM {image_pairs} WHERE grid_fits(processed_height, processed_width)
)
SELECT pair_id, tile.* EXCEPT (pixels), sha2(pixels, 256) AS sha256,
       sha2(enhance_pixels(pixels, width), 256) AS enhanced_sha256
FROM pictures, LATERAL cut_tiles(processed, processed_height, processed_width) AS tile
"""


def tile_grids_by_sql(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the tiles each edge rule would produce for every file whose header dimensions are within the size limits.

    File names are not checked. An edge rule produces no tiles if the image is too narrow for it.
    """
    register_sql_functions(spark, settings)
    size_limits = {"min_size": settings.min_size, "max_size": settings.max_size}
    return spark.sql(
        TILE_GRIDS_BY_EDGE_RULE,
        size_limits,
        image_files=read_table(spark, data_dir, "image_files"),
    )


def enhance_rasters_by_sql(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each pair's processed image into tiles and return each tile's SHA-256 before and after enhancement."""
    register_sql_functions(spark, settings)
    return spark.sql(
        ENHANCED_TILES, image_pairs=read_table(spark, data_dir, "image_pairs")
    )
