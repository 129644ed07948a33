"""Tests for blending, validating, merging and serving mosaics."""

from itertools import product

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain, plain_mosaics
from tests.support.awkward_tables import tile
from tests.support.plain_mosaics import (
    block_rows,
    group_by_mosaic,
    current_tiles,
    extent,
)
from tests.support.tables import (
    assert_rows_equal,
    collect_rows,
    select_fields,
    stored_files,
    write_tables,
)
from tileloom.kernels.decoding import decode_rgb
from tileloom.operators.levelling import level_brightness
from tileloom.operators.mosaics import BLOCK_KEY, compute_seam_differences
from tileloom.plans import mosaics
from tileloom.settings import ModelSettings, Settings
from tileloom.sinks.table import Table
from tileloom.sources.tables import read_table
from tileloom.streaming.mosaics import merged_blocks

BLEND_MODES = {
    mosaics.blend_gaussian: "gaussian",
    mosaics.blend_average: "average",
    mosaics.blend_overwrite: "none",
}


@pytest.mark.parametrize("job", BLEND_MODES, ids=BLEND_MODES.get)
def test_blending_matches_reference(spark, data_dir, root, workspace, job):
    assert_rows_equal(
        job(spark, data_dir, root),
        block_rows(current_tiles(data_dir), BLEND_MODES[job]),
    )
    assert (
        workspace.table("mosaic_blocks")
        .read()
        .filter("sha2(pixels, 256) != sha256")
        .isEmpty()
    )


def test_seam_mismatch_matches_reference(spark, data_dir):
    assert_rows_equal(
        mosaics.seam_mismatch(spark, data_dir),
        plain_mosaics.compute_seams(current_tiles(data_dir)),
    )


def test_levelling_converges_to_optimal_corrections(spark, data_dir):
    expected = plain_mosaics.compute_corrections(current_tiles(data_dir))
    assert_rows_equal(
        mosaics.level_tile_brightness(spark, data_dir), expected, tolerance=0.005
    )


def test_levelling_converges_across_regions(spark, tmp_path):
    rows = [
        tile(
            1,
            24 * row + column,
            6 * row,
            6 * column,
            np.full((8, 8, 3), 8 * column + row * row % 40, np.uint8),
        )
        for row, column in product(range(24), repeat=2)
    ]
    data_dir = write_tables(tmp_path, tiles=rows)
    tiles_df = read_table(spark, data_dir, "tiles")
    levelled_df = level_brightness(
        tiles_df,
        compute_seam_differences(tiles_df),
        0.1,
        0.005,
        region_tiles=8,
        margin_tiles=4,
    )
    assert_rows_equal(
        levelled_df,
        plain_mosaics.compute_corrections(current_tiles(data_dir)),
        tolerance=0.005,
    )


@pytest.mark.on_samples
def test_enhancement_metrics_use_only_covered_pixels(spark, data_dir):
    expected = []
    for mosaic_id, tiles in group_by_mosaic(current_tiles(data_dir)).items():
        enhanced = [
            {**tile_row, "image": plain.enhance(tile_row["image"])}
            for tile_row in tiles
        ]
        before, after = (
            np.concatenate(
                [
                    block.compressed()
                    for _, block in sorted(plain_mosaics.blocks(tile_rows).items())
                ]
            )
            for tile_rows in (tiles, enhanced)
        )
        totals = {
            "samples": after.size,
            "sample_sum": after.sum(),
            "squared_error": ((before - after) ** 2).sum(),
        }
        expected.append(
            {
                "mosaic_id": mosaic_id,
                "tiles": len(tiles),
                **totals,
                **plain.metrics(before, after),
            }
        )
    assert_rows_equal(mosaics.enhance_mosaics(spark, data_dir), expected)


def test_mosaic_record_counts_tiles_that_failed_inference(
    spark, awkward_dir, root, workspace
):
    mosaics.enhance_mosaics(
        spark, awkward_dir, root, Settings(model=ModelSettings("stencil16"))
    )
    assert dict(
        workspace.table("mosaic_records")
        .read()
        .select("mosaic_id", "failed_tiles")
        .collect()
    ) == {
        mosaic_id: sum(
            bool(tile_row["height"] % 16 or tile_row["width"] % 16)
            for tile_row in tiles
        )
        for mosaic_id, tiles in group_by_mosaic(current_tiles(awkward_dir)).items()
    }


def test_exported_images_match_mosaics(spark, data_dir, root):
    exports_df = mosaics.export_mosaic_pictures(spark, data_dir, root)
    output_files = stored_files(root)
    expected = []
    for mosaic_id, tiles in group_by_mosaic(current_tiles(data_dir)).items():
        height, width = extent(tiles)
        outcome = {
            "status": "too_large",
            "path": None,
            "file_bytes": None,
            "sha256": None,
        }
        if max(height, width) <= 16384:
            path = f"/data/output/mosaics/{mosaic_id}.png"
            image = plain_mosaics.window(tiles, 0, 0, 16384).data
            content = output_files.pop(path).read_bytes()
            assert (decode_rgb(content) == image).all()
            outcome = {
                "status": "written",
                "path": path,
                "file_bytes": len(content),
                "sha256": plain.sha256(image),
            }
        expected.append(
            {"mosaic_id": mosaic_id, "height": height, "width": width, **outcome}
        )
    assert_rows_equal(exports_df, expected)
    assert not output_files


def test_window_reads_match_reference(spark, data_dir):
    expected = [
        {
            "mosaic_id": mosaic_id,
            **plain.summary(plain_mosaics.window(tiles, 400, 400, 300).data),
        }
        for mosaic_id, tiles in group_by_mosaic(current_tiles(data_dir)).items()
        if min(extent(tiles)) > 400
    ]
    assert_rows_equal(mosaics.read_mosaic_window(spark, data_dir), expected)


def test_overviews_halve_resolution_at_each_level(spark, data_dir):
    expected = []
    for mosaic_id, tiles in group_by_mosaic(current_tiles(data_dir)).items():
        (height, width), level = extent(tiles), 0
        blocks = {
            position: block.data
            for position, block in plain_mosaics.blocks(tiles).items()
        }
        while max(height, width) > 64 and min(height, width) >= 2:
            height, width, level, parent_blocks = height // 2, width // 2, level + 1, {}
            for (row, column), block in blocks.items():
                parent = parent_blocks.setdefault(
                    (row // 2, column // 2), np.zeros((512, 512, 3), np.uint8)
                )
                parent[row % 2 * 256 :, column % 2 * 256 :][
                    : block.shape[0], : block.shape[1]
                ] = block
            blocks = {
                (row, column): plain.downsample_rounded(
                    parent[: 2 * (height - 256 * row), : 2 * (width - 256 * column)]
                )
                for (row, column), parent in parent_blocks.items()
            }
            expected += [
                {
                    "mosaic_id": mosaic_id,
                    "level": level,
                    "block_y": row,
                    "block_x": column,
                    **plain.summary(block),
                }
                for (row, column), block in blocks.items()
                if block.any()
            ]
    assert_rows_equal(mosaics.mosaic_overviews(spark, data_dir), expected)


def test_merging_later_attempts_upserts_blocks(spark, data_dir):
    initial_hashes = {
        tuple(select_fields(row, *BLOCK_KEY).values()): row["sha256"]
        for row in block_rows(current_tiles(data_dir, 1))
    }
    expected = []
    for row in block_rows(current_tiles(data_dir)):
        previous_hash = initial_hashes.get(
            tuple(select_fields(row, *BLOCK_KEY).values())
        )
        action = (
            "inserted"
            if previous_hash is None
            else "unchanged" if previous_hash == row["sha256"] else "updated"
        )
        change = {"previous_sha256": previous_hash, "action": action}
        expected.append(
            select_fields(row, *BLOCK_KEY, "height", "width", "sha256") | change
        )
    assert_rows_equal(mosaics.merge_redone_tiles(spark, data_dir), expected)


def test_merge_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, workspace, monkeypatch
):
    attempts_df = read_table(spark, awkward_dir, "tiles")
    mosaics.merge_tiles(attempts_df.filter("attempt = 1"), workspace)

    def fail_upsert(*args, **kwargs):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "upsert", fail_upsert)
        mosaics.merge_tiles(attempts_df, workspace)
    assert_rows_equal(
        merged_blocks(workspace).select(*mosaics.BLOCK_SUMMARY_COLUMNS),
        block_rows(current_tiles(awkward_dir, 1)),
    )

    blocks_df = mosaics.merge_tiles(attempts_df, workspace)
    table = workspace.table("merged_blocks")
    assert_rows_equal(
        blocks_df.select(*mosaics.BLOCK_SUMMARY_COLUMNS),
        block_rows(current_tiles(awkward_dir)),
    )
    assert blocks_df.filter("sha2(pixels, 256) != sha256").isEmpty()
    assert {row["mosaic_id"] for row in collect_rows(table.appended_since(1))} == {
        1,
        4,
        5,
    }
    mosaics.merge_tiles(attempts_df, workspace)
    assert table.appended_since(2).isEmpty()
