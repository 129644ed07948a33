"""Jobs that assemble tiles into mosaics, run quality checks on them, and export them.

A mosaic extends from the origin to the far edges of its current tiles; uncovered pixels are black. The
blending jobs write it to the `mosaic_blocks` table and return one row per 256x256 block that intersects a tile,
clipped to the mosaic bounds, with the `sample_sum` and `sha256` of its RGB bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tileloom.functions import paths
from tileloom.functions.quality import psnr, squared_error, ssim, sum_moments
from tileloom.kernels import filters
from tileloom.operators import mosaics
from tileloom.operators.comparison import compare_mosaics, locate_changes
from tileloom.operators.halos import filter_blocks, infer_blocks
from tileloom.operators.levelling import level_brightness
from tileloom.operators.mosaics import (
    BLOCK_SIZE,
    BLOCK_KEY,
    BLOCK_SUMMARY_COLUMNS,
    LEVELS_PER_PASS,
)
from tileloom.operators.pictures import assemble_pictures, verify_written_files
from tileloom.operators.rows import anti_join_keys
from tileloom.operators.tiles import current_tiles
from tileloom.plans.enhancement import DEFAULT_NETWORK
from tileloom.session import checkpoint, scratch_folder, shuffle_partitions
from tileloom.settings import DEFAULT_SETTINGS, ModelSettings, Settings
from tileloom.sinks.files import write_files
from tileloom.sinks.mosaics import MosaicVersions
from tileloom.sinks.sheets import SHEET_SIDE, write_sheets
from tileloom.sources.models import stage_network_file
from tileloom.sources.tables import read_table
from tileloom.streaming.mosaics import merge_tiles
from tileloom.workspace import Workspace

SHEETS_DIR = "/data/sheets"
# Covers the receptive field of eight 3x3 convolution layers.
MODEL_RECEPTIVE_RADIUS = 8


def blend_gaussian(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Blend overlapping tiles into seamless mosaics using Gaussian weights that peak at each tile's centre."""
    return _store_blocks(spark, data_dir, output_root, "gaussian").select(
        *BLOCK_SUMMARY_COLUMNS
    )


def blend_average(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Blend overlapping tiles into mosaics with equal weights, rounding down."""
    return _store_blocks(spark, data_dir, output_root, "average").select(
        *BLOCK_SUMMARY_COLUMNS
    )


def blend_overwrite(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Assemble mosaics without blending, taking overlapping pixels from the tile with the highest index."""
    return _store_blocks(spark, data_dir, output_root, "none").select(
        *BLOCK_SUMMARY_COLUMNS
    )


def mosaic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mosaic's pixel coverage and tile overlap depth, as a check before blending.

    Returns one row per mosaic; it is `complete` if every pixel is covered.
    """
    return mosaics.compute_coverage(_tiles(spark, data_dir))


def seam_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visible seams by measuring pixel differences in the overlap of each pair of tiles.

    Differences are `tile_a` minus `tile_b`, where `tile_a` has the lower index. Adjacent tiles that do not overlap
    produce no row.
    """
    return mosaics.compute_seam_differences(_tiles(spark, data_dir))


def level_tile_brightness(
    spark: SparkSession,
    data_dir: str,
    anchor_weight: float = 0.1,
    tolerance: float = 0.005,
) -> DataFrame:
    """Solve for the per-tile grey-level offsets that minimise brightness differences across a mosaic's overlaps.

    `anchor_weight` is the regularisation weight: the penalty for changing one tile pixel, relative to the penalty
    for a mismatch at one overlapping pixel.
    """
    tiles = _tiles(spark, data_dir)
    return level_brightness(
        checkpoint(tiles.drop("pixels")),
        mosaics.compute_seam_differences(tiles),
        anchor_weight,
        tolerance,
    )


def enhance_mosaics(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enhance and blend the tiles of images too large for one machine, and compute quality metrics.

    The blend of the filtered tiles is compared with that of the unfiltered ones, on covered pixels only. Returns
    one row per mosaic, and writes the `enhanced_blocks` and `mosaic_records` tables.
    """
    workspace = Workspace(spark, output_root)
    attempts = read_table(spark, data_dir, "tiles")
    blocks = workspace.publish(
        "enhanced_blocks", mosaics.enhance_and_blend(attempts, settings)
    )
    shape = ["mosaic_height", "mosaic_width"]
    metrics = ["samples", "sample_sum", "squared_error", "psnr_db", "ssim"]
    records = (
        blocks.groupBy("mosaic_id", *shape, col("mosaic_tiles").alias("tiles"))
        .agg(*sum_moments(), F.sum("failed_tiles").alias("failed_tiles"))
        .withColumns({"sample_sum": col("sum_b"), "squared_error": squared_error()})
        .withColumns({"psnr_db": psnr(), "ssim": ssim()})
        .select("mosaic_id", *shape, "failed_tiles", "tiles", *metrics)
    )
    return workspace.publish("mosaic_records", records).drop(*shape, "failed_tiles")


def export_mosaic_pictures(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export each mosaic as one PNG file and verify it by reading it back.

    Mosaics whose height or width exceeds `max_size` are skipped before blending. Returns one row per mosaic with
    the status "written" or "too_large"; `sha256` is the hash of the RGB bytes read from the file.
    """
    workspace, attempts = Workspace(spark, output_root, settings.layout), read_table(
        spark, data_dir, "tiles"
    )
    positions = mosaics.current_tile_positions(attempts)
    exceeds_max_size = f"greatest(mosaic_height, mosaic_width) > {settings.max_size}"
    oversized = checkpoint(
        mosaics.compute_mosaic_extents(positions).filter(exceeds_max_size)
    )
    attempts, positions = (
        anti_join_keys(df, oversized.select("mosaic_id"))
        for df in (attempts, positions)
    )
    blocks = mosaics.blend_current_attempts(
        attempts, settings.blending, settings.sigma_ratio, positions
    )
    patches = blocks.selectExpr(
        "*",
        f"block_y * {BLOCK_SIZE} AS y",
        f"block_x * {BLOCK_SIZE} AS x",
        "mosaic_height AS picture_height",
        "mosaic_width AS picture_width",
    )
    oversized = oversized.selectExpr(
        "mosaic_id", "int(mosaic_height) AS height", "int(mosaic_width) AS width"
    )
    path = paths.mosaic_path(settings.layout)
    with scratch_folder(spark) as scratch_dir:
        pictures = assemble_pictures(patches, ["mosaic_id"], 3, scratch_dir).withColumn(
            "path", path
        )
        exports = (
            verify_written_files(
                write_files(pictures, workspace.store, {"path": "png"}),
                workspace.store,
                "path",
            )
            .unionByName(oversized, allowMissingColumns=True)
            .withColumn("status", expr("if(path IS NULL, 'too_large', 'written')"))
            .select(
                "mosaic_id", "height", "width", "status", "path", "file_bytes", "sha256"
            )
        )
        return workspace.publish("mosaic_exports", exports)


def read_mosaic_window(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    top: int = 400,
    left: int = 400,
    height: int = 300,
    width: int = 300,
) -> DataFrame:
    """Store the mosaics, then read one window back from each for close inspection.

    The window is clipped to the mosaic bounds; a mosaic that does not intersect it produces no row.
    """
    blocks = _store_blocks(spark, data_dir, output_root, "gaussian")
    windows = mosaics.read_window(blocks, top, left, height, width)
    return windows.select("mosaic_id", "height", "width", "sample_sum", "sha256")


def mosaic_overviews(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    target_size: int = 64,
) -> DataFrame:
    """Build an overview pyramid for each mosaic, downsampling by 2 until its longer side is at most `target_size`.

    Each level holds the rounded 2x2 means of the previous level. Returns the blocks that are not entirely black, as
    stored in the `mosaic_overviews` table, which is partitioned by level.
    """
    overviews = Workspace(spark, output_root).table("mosaic_overviews")
    level = LEVELS_PER_PASS
    blocks = mosaics.blend_current_attempts(
        read_table(spark, data_dir, "tiles"), "gaussian", DEFAULT_SETTINGS.sigma_ratio
    )
    overviews.replace(
        mosaics.build_next_overview_levels(
            blocks.withColumn("level", lit(0)), target_size
        ),
        ["level"],
    )
    exceeds_target_size = f"greatest(mosaic_height, mosaic_width) > {target_size}"
    while not (
        coarsest_blocks := overviews.read().filter(
            f"level = {level} AND {exceeds_target_size}"
        )
    ).isEmpty():
        overviews.append(
            mosaics.build_next_overview_levels(coarsest_blocks, target_size), ["level"]
        )
        level += LEVELS_PER_PASS
    return overviews.read().select("mosaic_id", "level", *BLOCK_SUMMARY_COLUMNS[1:])


def merge_redone_tiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store mosaics built from first attempts, upsert the later attempts, and report the action for each block.

    `action` is "inserted", "updated" or "unchanged". Afterwards the workspace's `merged_blocks` table matches a
    full blend of all tiles.
    """
    workspace = Workspace(spark, output_root)
    attempts = read_table(spark, data_dir, "tiles")
    before = merge_tiles(attempts.filter("attempt = 1"), workspace)
    after = merge_tiles(attempts.filter("attempt != 1"), workspace)
    action = """CASE WHEN previous_sha256 IS NULL THEN 'inserted'
                     WHEN previous_sha256 = sha256 THEN 'unchanged' ELSE 'updated' END"""
    joined = after.join(
        before.selectExpr(*BLOCK_KEY, "sha256 AS previous_sha256"), BLOCK_KEY, "left"
    )
    return joined.selectExpr(
        *BLOCK_KEY,
        "height",
        "width",
        "previous_sha256",
        "sha256",
        f"{action} AS action",
    )


def filter_whole_mosaics(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    filter_name: str = "enhance",
) -> DataFrame:
    """Denoise and sharpen stored mosaics of any size without seams, exactly matching whole-image filtering.

    Stores the versions "blended" and "filtered", and returns the filtered blocks with their `changed_samples`.
    Uncovered areas are treated as black, and produce a block only if the filtered result is not black.
    """
    versions = MosaicVersions(Workspace(spark, output_root))
    _store_version(versions, "blended", read_table(spark, data_dir, "tiles"))
    filtered = filter_version(versions, "blended", "filtered", filter_name)
    return filtered.select(
        *BLOCK_KEY, "height", "width", "changed_samples", "sample_sum", "sha256"
    )


def filter_version(
    versions: MosaicVersions, source: str, target: str, filter_name: str = "enhance"
) -> DataFrame:
    """Apply a filter from `filters.FILTERS_BY_NAME` to the `source` version and store the result as `target`."""
    filtered = filter_blocks(
        versions.read(source), *filters.FILTERS_BY_NAME[filter_name], versions.buckets
    )
    return versions.write(target, filtered, hashed_into=versions.buckets)


def restore_whole_mosaics(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    network: str = DEFAULT_NETWORK,
    reach: int = MODEL_RECEPTIVE_RADIUS,
) -> DataFrame:
    """Run a neural network over stored mosaics of any size without seams, matching whole-image inference.

    `network` identifies a row of `model_files`. Stores the versions "blended" and "restored", and returns the
    restored blocks with their `changed_samples`. Areas with no input block produce no output block.
    """
    versions = MosaicVersions(Workspace(spark, output_root))
    model = ModelSettings("onnx", stage_network_file(spark, data_dir, network))
    _store_version(versions, "blended", read_table(spark, data_dir, "tiles"))
    restored = infer_version(versions, "blended", "restored", model, reach)
    return restored.select(
        *BLOCK_KEY, "height", "width", "changed_samples", "sample_sum", "sha256"
    )


def infer_version(
    versions: MosaicVersions,
    source: str,
    target: str,
    model: ModelSettings,
    reach: int = MODEL_RECEPTIVE_RADIUS,
) -> DataFrame:
    """Run inference on the `source` version and store the result as `target`.

    The model's receptive field radius must be at most `reach` pixels.
    """
    inferred = infer_blocks(versions.read(source), model, reach, versions.buckets)
    return versions.write(target, inferred, hashed_into=versions.buckets)


def export_mosaic_sheets(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    side: int = SHEET_SIDE,
) -> DataFrame:
    """Export mosaics of any size as TIFF sheets of at most `side` x `side` pixels.

    Returns one row per sheet with its position in the mosaic, its `path` and the `sha256` of its RGB bytes.
    """
    workspace = Workspace(spark, output_root)
    _store_version(
        MosaicVersions(workspace), "blended", read_table(spark, data_dir, "tiles")
    )
    return export_version(workspace, "blended", side)


def export_version(
    workspace: Workspace, version: str, side: int = SHEET_SIDE
) -> DataFrame:
    """Write a stored version as sheets under /data/sheets/<version>, and list them in the `sheets_<version>` table.

    Mosaics that were imported from georeferenced files retain their georeferencing.
    """
    versions = MosaicVersions(workspace)
    folder = f"{SHEETS_DIR}/{version}"
    sheets = write_sheets(
        versions.read(version), versions.map_tags(), workspace.store, folder, side
    )
    return workspace.publish(f"sheets_{version}", sheets)


def compare_mosaic_versions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Measure the effect of reprocessing as PSNR and SSIM between the first-attempt and current mosaics.

    Both versions are stored, read back and compared over their common extent, including uncovered (black) pixels.
    Returns one row per mosaic that has a first attempt; identical crops have a PSNR of +Infinity and an SSIM of 1.
    """
    versions = MosaicVersions(Workspace(spark, output_root))
    return compare_mosaics(
        *_store_first_and_current_versions(
            versions, read_table(spark, data_dir, "tiles")
        ),
        versions.buckets,
    )


def locate_mosaic_changes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    tolerance: int = 0,
) -> DataFrame:
    """Locate the mosaic regions changed by reprocessing, so that only those need review.

    Compares the same versions and crops as `compare_mosaic_versions`. Returns one row per block in which a sample
    changed by more than `tolerance`, with the bounding box and count of such samples and the maximum difference.
    """
    versions = MosaicVersions(Workspace(spark, output_root))
    first, current = _store_first_and_current_versions(
        versions, read_table(spark, data_dir, "tiles")
    )
    return locate_changes(first, current, versions.buckets, tolerance)


def _store_first_and_current_versions(
    versions: MosaicVersions, attempts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    first = _store_version(versions, "first_attempts", attempts.filter("attempt = 1"))
    return first, _store_version(versions, "blended", attempts)


def _store_version(
    versions: MosaicVersions, name: str, attempts: DataFrame
) -> DataFrame:
    blocks = mosaics.blend_current_attempts(
        attempts, "gaussian", DEFAULT_SETTINGS.sigma_ratio
    )
    return versions.write(name, blocks, hashed_into=shuffle_partitions(versions.spark))


def _tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_tiles(read_table(spark, data_dir, "tiles"))


def _store_blocks(
    spark: SparkSession, data_dir: str, output_root: str | None, blending: str
) -> DataFrame:
    blocks = mosaics.blend_current_attempts(
        read_table(spark, data_dir, "tiles"), blending, DEFAULT_SETTINGS.sigma_ratio
    )
    return Workspace(spark, output_root).publish("mosaic_blocks", blocks)
