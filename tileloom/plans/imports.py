"""Import large TIFF files into the mosaic store, and import and export amplitude bands as 16-bit greyscale files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tileloom.operators.band_files import decode_band_files, write_band_files
from tileloom.operators.bands import BLACK, WHITE
from tileloom.operators.mosaics import assemble_blocks
from tileloom.operators.rows import anti_join_keys
from tileloom.session import shuffle_partitions, staged
from tileloom.sinks.mosaics import MosaicVersions
from tileloom.sources.files import read_folder
from tileloom.sources.tables import read_table
from tileloom.sources.tiff import TASK_BYTES, read_tiffs
from tileloom.workspace import Workspace

BANDS_DIR = "/data/bands"


def import_tiff_folder(
    folder: str,
    workspace: Workspace,
    version: str = "imported",
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Import each TIFF file under a folder, regardless of size, as a mosaic of the given version and return the blocks.

    Blocks keep their file's relative `path`, whose hash is the `mosaic_id`. A file that is truncated or has any
    decoding error produces no blocks and is listed with its `reason` in `quarantined_tiffs`.
    Georeferencing is stored in `mosaic_map_tags` and applies to all versions of the mosaic.
    """
    with staged(read_tiffs(workspace.spark, folder, task_bytes)) as patches:
        corrupt_files = (
            patches.filter("error IS NOT NULL")
            .groupBy("path")
            .agg(F.min("error").alias("reason"))
        )
        valid_patches = anti_join_keys(
            patches.drop("error"),
            workspace.publish("quarantined_tiffs", corrupt_files).select("path"),
        )
        valid_patches = valid_patches.selectExpr(
            "xxhash64(path) AS mosaic_id",
            "* EXCEPT (picture_height, picture_width)",
            "bigint(picture_height) AS mosaic_height",
            "bigint(picture_width) AS mosaic_width",
        )
        versions = MosaicVersions(workspace)
        versions.place_on_map(valid_patches.filter("map_tags IS NOT NULL"))
        return versions.write(
            version,
            assemble_blocks(valid_patches.drop("map_tags")),
            shuffle_partitions(workspace.spark),
        )


def export_band_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export every amplitude band, unstretched, as 16-bit greyscale PNG and TIFF files for use in other tools.

    Amplitudes are clipped to 0..65535, and missing values are written as 0. Returns the `band_files` table: each
    file's band, `container`, size and store `path` under /data/bands.
    """
    workspace = Workspace(spark, output_root)
    lines = read_table(spark, data_dir, "band_lines")
    return workspace.publish(
        "band_files", write_band_files(lines, workspace.store, BANDS_DIR)
    )


def import_band_folder(
    folder: str, workspace: Workspace, black: int = BLACK, white: int = WHITE
) -> DataFrame:
    """Load a folder of 16-bit greyscale PNG and TIFF files as RGB images, stretched from `black` to `white`.

    Writes them to the `band_rasters` table, and lists all other files with their `reason` in `rejected_band_files`.
    Returns each image's `path`, dimensions, `amplitude_sum`, `max_amplitude` and the `sha256` of its RGB bytes.
    """
    decoded = decode_band_files(
        read_folder(workspace.spark, folder).select("path", "content"), black, white
    )
    with staged(decoded) as chunks:
        rejects = workspace.publish(
            "rejected_band_files",
            chunks.filter("reason IS NOT NULL").select("path", "reason"),
        )
        rasters = workspace.publish(
            "band_rasters",
            anti_join_keys(chunks.drop("reason"), rejects.select("path")),
        )
    return rasters.filter("sha256 IS NOT NULL").drop("y", "pixels")
