"""Tests for filtering and model inference on the tiles table."""

import pytest

from tests.support import plain
from tests.support.plain_mosaics import current_tiles
from tests.support.tables import assert_rows_equal, collect_rows, select_fields
from tileloom.plans import tiles
from tileloom.settings import ModelSettings

FILTERS = {
    tiles.denoise_tiles: plain.median,
    tiles.blur_tiles: plain.blur,
    tiles.sharpen_tiles: plain.sharpen,
    tiles.enhance_tiles: plain.enhance,
    tiles.infer_tiles_batched: plain.stencil,
}


def summarize_tile_change(tile, result):
    summary = select_fields(plain.summary(result), "sample_sum", "sha256")
    return (
        select_fields(tile, "mosaic_id", "tile_index")
        | {"changed_samples": (result != tile["image"]).sum()}
        | summary
    )


@pytest.mark.parametrize("job", FILTERS, ids=lambda job: job.__name__)
def test_filters_each_tile_independently(spark, data_dir, job):
    assert_rows_equal(
        job(spark, data_dir),
        [
            summarize_tile_change(tile, FILTERS[job](tile["image"]))
            for tile in current_tiles(data_dir)
        ],
    )


def test_filter_model_writes_enhanced_tiles_with_original_positions(
    spark, awkward_dir, root, workspace
):
    tiles.infer_tiles_batched(
        spark, awkward_dir, root, ModelSettings("filter", batch_size=5)
    )
    position_columns = ("mosaic_id", "tile_index", "x", "y", "width", "height")
    expected = [
        select_fields(tile, *position_columns)
        | {"pixels": plain.enhance(tile["image"]).astype("uint8").tobytes()}
        for tile in current_tiles(awkward_dir)
    ]
    assert_rows_equal(
        workspace.table("inferred_tiles").read().select(*position_columns, "pixels"),
        expected,
    )


def test_median_filter_repeats_until_convergence(spark, data_dir):
    expected = []
    for tile in current_tiles(data_dir):
        image, passes = tile["image"], 0
        while passes < 10 and ((denoised := plain.median(image)) != image).any():
            image, passes = denoised, passes + 1
        expected.append(
            summarize_tile_change(tile, image)
            | {"passes": passes, "settled": passes < 10}
        )
    assert_rows_equal(tiles.denoise_until_stable(spark, data_dir), expected)


def test_tiles_unsupported_by_model_pass_through_unchanged(spark, data_dir):
    results = collect_rows(tiles.infer_tiles_with_fallback(spark, data_dir))
    expected = []
    for tile in current_tiles(data_dir):
        is_unsupported = bool(tile["height"] % 16 or tile["width"] % 16)
        sha256 = plain.sha256(
            tile["image"] if is_unsupported else plain.stencil(tile["image"])
        )
        expected.append(
            select_fields(tile, "mosaic_id", "tile_index")
            | {"passthrough": is_unsupported, "sha256": sha256}
        )
    assert_rows_equal(
        [
            select_fields(row, "mosaic_id", "tile_index", "passthrough", "sha256")
            for row in results
        ],
        expected,
    )
    for row in results:
        assert (
            row["passthrough"]
            == (row["error"] is not None)
            == (row["route"] not in ("batch", "single"))
        )


def test_writes_current_and_damaged_tiles_to_separate_tables(
    spark, awkward_dir, root, workspace
):
    tiles.validate_tiles(spark, awkward_dir, root)
    columns = ("mosaic_id", "tile_index", "attempt", "pixels")
    expected = [select_fields(tile, *columns) for tile in current_tiles(awkward_dir)]
    assert_rows_equal(
        workspace.table("current_tiles").read().select(*columns), expected
    )
    damaged = (
        workspace.table("damaged_tiles")
        .read()
        .select("mosaic_id", "tile_index", "reason")
        .collect()
    )
    assert sorted(damaged) == [
        (1, 0, "no_pixels"),
        (1, 1, "wrong_size"),
        (7, 0, "wrong_size"),
    ]
