"""Jobs that prepare image files for enhancement: validation, cataloguing, ingestion, grid planning and tiling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, expr, inline, lit, struct

from tileloom.functions.grids import grid_fits, tile_count, tile_grid, tile_pixels
from tileloom.functions.headers import file_extension, named_format
from tileloom.functions.times import utc_date
from tileloom.operators.inspection import inspect_files
from tileloom.operators.pictures import (
    validate_headers,
    split_pictures_into_tiles,
    decode_pictures,
    inspect_valid_files,
    with_headers,
)
from tileloom.operators.rows import spread
from tileloom.operators.tiling_error import compute_tiling_errors
from tileloom.session import checkpoint, scratch_folder
from tileloom.settings import DEFAULT_SETTINGS, EDGE_RULES, Settings
from tileloom.sources.tables import read_table
from tileloom.workspace import Workspace

# Options available on the upload page.
OFFERED_TILE_SIZES = (256, 512, 1024)
OFFERED_OVERLAPS = (16, 32, 64)

REJECT_COLUMNS = ["file_id", "image_id", "path", "arrived_at", "verdict"]


def validate_images(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check, as a dry run, that each file exists and has an allowed extension and dimensions.

    The `verdict` is "missing", "format", "unreadable", "size" or "valid". Readability is determined from the file
    content, not the file name.
    """
    return validate_files(read_table(spark, data_dir, "image_files"), settings)


def validate_files(
    files: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate file headers without writing any output. A file truncated after its header still passes."""
    dim_exprs = [
        f"if(verdict IN ('size', 'overlap', 'valid'), {dim}, NULL) AS {dim}"
        for dim in ("width", "height")
    ]
    return validate_headers(files, settings).selectExpr(
        "file_id", "image_id", "extension", "verdict", *dim_exprs
    )


def image_header_catalog(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Catalog each file's detected format, size and colour mode, and flag extensions that do not match the format.

    Returns the `header_catalog` table, with one row per existing file. Corruption after the header is ignored.
    """
    files = read_table(spark, data_dir, "image_files").filter("content IS NOT NULL")
    catalog = (
        with_headers(files.withColumn("extension", file_extension("path")))
        .withColumn("named_format", named_format("extension"))
        .selectExpr(
            "file_id",
            "bigint(length(content)) AS size_bytes",
            "container",
            "width",
            "height",
            "colour_mode",
            "named_format",
            "nvl(container != named_format, false) AS misnamed",
        )
    )
    return Workspace(spark, output_root).publish("header_catalog", catalog)


def ingest_files(
    files: DataFrame, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bulk load files into a table of RGB rasters partitioned by arrival date, and quarantine invalid files.

    `files` usually comes from `read_folder` or `read_listed_files`. Each file is decoded and written by the task
    that reads it. Returns each file's verdict.
    """
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    validated = validate_headers(files, settings).select(
        *REJECT_COLUMNS, arrival_date, "height", "width", "content"
    )
    with scratch_folder(workspace.spark) as scratch_dir:
        inspected = inspect_valid_files(validated, scratch_dir)
        decoded = decode_pictures(validated.filter("verdict = 'valid'"), scratch_dir)
        rasters = workspace.publish("rasters", decoded, ["arrival_date"]).filter(
            "sha256 IS NOT NULL"
        )
    rejected = _write_rejected_files(inspected, rasters, workspace)
    verdicts = rasters.unionByName(rejected, allowMissingColumns=True)
    return verdicts.select("file_id", "verdict", "height", "width", "sha256")


def plan_tile_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the tiles of every valid image from its dimensions alone, indexed in row-major order."""
    return (
        _read_valid_pictures(spark, data_dir, settings)
        .select("file_id", "height", "width", tile_grid(settings.edge).alias("grid"))
        .selectExpr("*", "posexplode(grid.ys) AS (row, y)")
        .selectExpr("*", "posexplode(grid.xs) AS (column, x)")
        .selectExpr(
            "file_id",
            "row * size(grid.xs) + column AS tile_index",
            "x",
            "y",
            "least(grid.side, width - x) AS width",
            "least(grid.side, height - y) AS height",
            "size(grid.ys) * size(grid.xs) AS num_tiles",
        )
    )


def cut_tiles_clamped(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split every image into equally sized, overlapping tiles and store them as input for any model.

    Writes the `picture_tiles` and `rejected_files` tables, and returns each tile's position, sample sum and SHA-256.
    """
    workspace = Workspace(spark, output_root)
    files = read_table(spark, data_dir, "image_files")
    settings = replace(settings, edge="clamped")
    valid = validate_headers(spread(files, "file_id"), settings).filter(
        "verdict = 'valid'"
    )
    with scratch_folder(spark) as scratch_dir:
        inspected = inspect_valid_files(
            validate_headers(files, settings).select(*REJECT_COLUMNS, "content"),
            scratch_dir,
        )
        tiles = workspace.publish(
            "picture_tiles",
            split_pictures_into_tiles(valid, "file_id", settings.edge, scratch_dir),
        )
    _write_rejected_files(inspected, tiles.filter("tile_index = 0"), workspace)
    return tiles.drop("pixels")


def tiling_cost_by_setting(
    spark: SparkSession,
    data_dir: str,
    tile_sizes: Sequence[int] = OFFERED_TILE_SIZES,
    overlaps: Sequence[int] = OFFERED_OVERLAPS,
) -> DataFrame:
    """Estimate the processing cost of each combination of tile size, overlap and edge rule before a run.

    `overhead` is the ratio of tile pixels to image pixels. `rejected` counts images too narrow for the overlap.

    Tile counts are computed by formula, once per distinct image size, without enumerating the tiles.
    """
    pictures = _read_valid_pictures(spark, data_dir, DEFAULT_SETTINGS)
    size_counts = pictures.groupBy("height", "width").agg(count("*").alias("files"))
    # Add a zero-count placeholder row so every setting appears in the report even when there are no images.
    size_counts = size_counts.union(spark.sql("VALUES (1, 1, 0L)"))
    cost_structs = [
        struct(
            lit(edge).alias("edge"),
            grid_fits(edge).alias("fits"),
            tile_count(edge).alias("tiles"),
            tile_pixels(edge).alias("pixels"),
        )
        for edge in EDGE_RULES
    ]
    return (
        size_counts.withColumn("tile_size", explode(lit(list(tile_sizes))))
        .withColumn("overlap", explode(lit(list(overlaps))))
        .select("*", inline(array(*cost_structs)))
        .groupBy("tile_size", "overlap", "edge")
        .agg(
            expr("sum(if(fits, files, 0)) AS pictures"),
            expr("sum(if(fits, 0, files)) AS rejected"),
            expr("sum(files * tiles) AS tiles"),
            expr("sum(files * pixels) AS tile_pixels"),
            expr(
                "try_divide(sum(files * pixels), sum(if(fits, files * height * width, 0))) AS overhead"
            ),
        )
    )


def tiling_error_by_overlap(
    spark: SparkSession,
    data_dir: str,
    overlaps: Sequence[int] = OFFERED_OVERLAPS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure seam artifacts for each overlap by comparing tiled filtering with whole-image filtering.

    Returns the count and magnitude of sample differences for each image and each overlap smaller than its tile size.
    """
    files = spread(read_table(spark, data_dir, "image_files"), "file_id")
    pictures = validate_headers(files, settings).filter(
        "verdict IN ('valid', 'overlap')"
    )
    with scratch_folder(spark) as scratch_dir:
        inspect_files(pictures.select("content"), scratch_dir)
        return checkpoint(
            compute_tiling_errors(pictures, scratch_dir, overlaps, settings)
        )


def _read_valid_pictures(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return validate_headers(
        read_table(spark, data_dir, "image_files"), settings
    ).filter("verdict = 'valid'")


def _write_rejected_files(
    validated: DataFrame, accepted: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write files not in `accepted` to `rejected_files`, marking those with a valid header but no pixels as corrupt."""
    rejected = validated.select(*REJECT_COLUMNS).join(accepted, "file_id", "left_anti")
    return workspace.publish(
        "rejected_files", rejected.replace("valid", "corrupt", "verdict")
    )
