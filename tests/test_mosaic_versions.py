"""Tests for filtering and comparing stored mosaic versions without shuffling full pixel blocks."""

import re
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from tests.support import plain
from tests.support.awkward_tables import tile
from tests.support.picture_files import make_test_image
from tests.support.plain_mosaics import blocks, group_by_mosaic, current_tiles, extent
from tests.support.tables import assert_rows_equal, collect_rows, rows_of, write_tables
from tileloom.kernels import filters
from tileloom.models.registry import load_model
from tileloom.operators.comparison import compare_mosaics, locate_changes
from tileloom.operators.halos import filter_blocks, infer_blocks
from tileloom.operators.mosaics import blend_current_attempts
from tileloom.plans import mosaics
from tileloom.settings import ModelSettings
from tileloom.sinks.mosaics import MosaicVersions
from tileloom.sources.tables import read_table
from tileloom.workspace import Workspace


def blend_region(tiles, top, left, bottom, right):
    overlapping = [
        t
        for t in tiles
        if top - t["height"] < t["y"] < bottom and left - t["width"] < t["x"] < right
    ]
    placements = [(t["y"], t["x"], t["image"]) for t in overlapping]
    return plain.blend(
        placements, "gaussian", bottom - top, right - left, top, left
    ).data


def stored(spark, versions, name, folder, tiles):
    attempts_df = read_table(spark, write_tables(folder / name, tiles=tiles), "tiles")
    return versions.write(name, blend_current_attempts(attempts_df, "none", 0.5))


def assemble_image(rows):
    image = np.zeros((rows[0]["mosaic_height"], rows[0]["mosaic_width"], 3), int)
    for row in rows:
        block = plain.parse_image(row["pixels"], row["height"], row["width"])
        image[256 * row["block_y"] :, 256 * row["block_x"] :][:256, :256] = block
    return image


def test_block_filtering_matches_reference_with_wide_margin(spark, data_dir):
    expected = []
    for mosaic_id, tiles in group_by_mosaic(current_tiles(data_dir)).items():
        covered, (height, width) = set(blocks(tiles)), extent(tiles)
        for row, column in {
            (y + dy, x + dx)
            for y, x in covered
            for dy, dx in product((-1, 0, 1), repeat=2)
        }:
            y, x = 256 * row, 256 * column
            if 0 <= y < height and 0 <= x < width:
                top, left = max(y - 20, 0), max(x - 20, 0)
                region = blend_region(
                    tiles, top, left, min(y + 276, height), min(x + 276, width)
                )
                before, after = (
                    image[y - top :, x - left :][:256, :256]
                    for image in (region, plain.enhance(region))
                )
                if (row, column) in covered or after.any():
                    key = {"mosaic_id": mosaic_id, "block_y": row, "block_x": column}
                    expected.append(
                        {
                            **key,
                            **plain.summary(after),
                            "changed_samples": (before != after).sum(),
                        }
                    )
    assert_rows_equal(mosaics.filter_whole_mosaics(spark, data_dir), expected)


def test_every_block_filter_matches_full_image_filtering(spark, tmp_path, workspace):
    """The centre block has no tile, and the last block row and column are narrower than the filter radius."""
    image = make_test_image(513, 515)
    image[256:512, 256:512] = 0
    origins = [
        origin for origin in product((0, 256, 512), repeat=2) if origin != (256, 256)
    ]
    tiles = [
        tile(1, n, y, x, image[y : y + 256, x : x + 256])
        for n, (y, x) in enumerate(origins)
    ]
    versions = MosaicVersions(workspace)
    assert stored(spark, versions, "ring", tmp_path, tiles).count() == 8
    for name in filters.FILTERS_BY_NAME:
        result = collect_rows(mosaics.filter_version(versions, "ring", name, name))
        assert len(result) == (8 if name == "sharpen" else 9)
        assert (assemble_image(result) == getattr(plain, name)(image.astype(int))).all()


def test_block_inference_with_stored_model_matches_full_mosaic_inference(
    spark, sample_dirs, tmp_path
):
    data_dir = str(sample_dirs / "sf0.01")
    expected = []
    model_files = {
        row["model_name"]: row["content"] for row in rows_of(data_dir, "model_files")
    }
    (tmp_path / "network.onnx").write_bytes(model_files["relief_base"])
    model = load_model(ModelSettings("onnx", str(tmp_path / "network.onnx")))
    for mosaic_id, tiles in group_by_mosaic(current_tiles(data_dir)).items():
        height, width = extent(tiles)
        for row, column in blocks(tiles):
            y, x = 256 * row, 256 * column
            top, left = max(y - 40, 0), max(x - 40, 0)
            region = blend_region(
                tiles, top, left, min(y + 296, height), min(x + 296, width)
            )
            before, after = (
                image[y - top :, x - left :][:256, :256]
                for image in (region, *model([region]))
            )
            key = {"mosaic_id": mosaic_id, "block_y": row, "block_x": column}
            expected.append(
                {
                    **key,
                    **plain.summary(after),
                    "changed_samples": (before != after).sum(),
                }
            )
    assert_rows_equal(mosaics.restore_whole_mosaics(spark, data_dir), expected)


def test_inference_processes_black_blocks_skips_missing_blocks_and_enforces_radius(
    spark, tmp_path, workspace
):
    image = make_test_image(257, 513)
    versions = MosaicVersions(workspace)
    model = ModelSettings("stencil")
    image[:, 250:] = 0
    stored(
        spark,
        versions,
        "holed",
        tmp_path,
        [tile(1, 0, 0, 0, image[:, :256]), tile(1, 1, 0, 512, image[:, 512:])],
    )
    (expected,) = load_model(model)([image])
    expected[:, 256:512] = 0
    result = collect_rows(
        mosaics.infer_version(versions, "holed", "inferred", model, reach=1)
    )
    assert (
        len(result) == 4
        and expected[:, 512].all()
        and (assemble_image(result) == expected).all()
    )
    with pytest.raises(Exception, match="looks further than 1 pixels"):
        mosaics.infer_version(
            versions, "holed", "seamy", ModelSettings("filter"), reach=1
        )


@pytest.mark.on_samples
def test_change_detection_matches_per_sample_comparison(spark, data_dir):
    expected = []
    current = group_by_mosaic(current_tiles(data_dir))
    for mosaic_id, first in group_by_mosaic(current_tiles(data_dir, 1)).items():
        height, width = map(min, extent(first), extent(current[mosaic_id]))
        for row, column in {*blocks(first), *blocks(current[mosaic_id])}:
            y, x = 256 * row, 256 * column
            if y < height and x < width:
                box = y, x, min(y + 256, height), min(x + 256, width)
                abs_diff = abs(
                    blend_region(first, *box) - blend_region(current[mosaic_id], *box)
                )
                ys, xs, _ = np.nonzero(abs_diff > 2)
                if len(ys):
                    expected.append(
                        {
                            "mosaic_id": mosaic_id,
                            "block_y": row,
                            "block_x": column,
                            "y": y + min(ys),
                            "x": x + min(xs),
                        }
                        | {
                            "height": max(ys) - min(ys) + 1,
                            "width": max(xs) - min(xs) + 1,
                        }
                        | {"changed_samples": len(ys), "largest_change": abs_diff.max()}
                    )
    assert_rows_equal(
        mosaics.locate_mosaic_changes(spark, data_dir, tolerance=2), expected
    )


def test_version_metrics_match_reference_over_shared_extent(spark, data_dir):
    expected = []
    current = group_by_mosaic(current_tiles(data_dir))
    for mosaic_id, first in group_by_mosaic(current_tiles(data_dir, 1)).items():
        height, width = map(min, extent(first), extent(current[mosaic_id]))
        origins = [
            (256 * y, 256 * x) for y, x in {*blocks(first), *blocks(current[mosaic_id])}
        ]
        boxes = [
            (y, x, min(y + 256, height), min(x + 256, width))
            for y, x in origins
            if y < height and x < width
        ]
        a, b = (
            np.concatenate([blend_region(tiles, *box).ravel() for box in boxes])
            for tiles in (first, current[mosaic_id])
        )
        n = 3 * height * width
        error = int(((a - b) ** 2).sum())
        mean_a, mean_b = a.sum() / n, b.sum() / n
        variance_sum = (a @ a + b @ b) / n - mean_a**2 - mean_b**2
        covariance = a @ b / n - mean_a * mean_b
        luminance = (2 * mean_a * mean_b + 6.5025) / (mean_a**2 + mean_b**2 + 6.5025)
        expected.append(
            {
                "mosaic_id": mosaic_id,
                "height": height,
                "width": width,
                "samples": n,
                "squared_error": error,
            }
            | {
                "changed_samples": (a != b).sum(),
                "psnr_db": 10 * np.log10(255**2 * n / error) if error else np.inf,
            }
            | {
                "ssim": luminance
                * (2 * covariance + 58.5225)
                / (variance_sum + 58.5225)
            }
        )
    assert_rows_equal(mosaics.compare_mosaic_versions(spark, data_dir), expected)


def test_comparison_is_symmetric_for_different_shapes_and_coverage(
    spark, tmp_path, workspace
):
    patch = make_test_image(40, 40)
    versions = MosaicVersions(workspace)
    tiles_a = [
        tile(1, 0, 0, 0, patch),
        tile(1, 1, 250, 600, patch),
        tile(2, 0, 0, 0, patch),
    ]
    tiles_b = [
        tile(1, 0, 10, 10, patch),
        tile(1, 1, 600, 0, patch),
        tile(1, 2, 260, 270, patch),
    ]
    # Neither version of mosaic 3 has a block within their shared extent.
    tiles_a.append(tile(3, 0, 0, 900, patch))
    tiles_b.append(tile(3, 0, 900, 0, patch))
    dfs = [
        stored(spark, versions, name, tmp_path, tiles)
        for name, tiles in (("one", tiles_a), ("other", tiles_b))
    ]

    a, b = (
        assemble_image(collect_rows(df.filter("mosaic_id = 1")))[:290, :310]
        for df in dfs
    )
    totals = {
        "samples": a.size,
        "changed_samples": (a != b).sum(),
        "squared_error": ((a - b) ** 2).sum(),
    }
    empty_metrics = {
        "samples": 4800,
        "changed_samples": 0,
        "squared_error": 0,
        "psnr_db": np.inf,
        "ssim": 1.0,
    }
    expected = [
        {"mosaic_id": 1, "height": 290, "width": 310, **totals, **plain.metrics(a, b)},
        {"mosaic_id": 3, "height": 40, "width": 40, **empty_metrics},
    ]
    for first_df, second_df in (dfs, dfs[::-1]):
        assert_rows_equal(
            compare_mosaics(first_df, second_df, versions.buckets), expected
        )


def test_new_session_reuses_bucketing_and_shuffles_only_halos(
    spark, awkward_dir, root, capsys
):
    mosaics.compare_mosaic_versions(spark, awkward_dir, root)
    assert len(list(Path(root).glob("tables/mosaics/*/*.parquet"))) == 2 * 4
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    versions = MosaicVersions(Workspace(session, root))
    first_df = versions.read("first_attempts")
    second_df = versions.read("blended")

    def get_shuffled_columns(df):
        df.explain("formatted")
        return " ".join(
            re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        )

    assert not re.search(
        "pixels|first#|second#",
        get_shuffled_columns(compare_mosaics(first_df, second_df, versions.buckets)),
    )
    shuffled_columns = get_shuffled_columns(
        filter_blocks(
            second_df, filters.enhance, filters.ENHANCE_RADIUS, versions.buckets
        )
    )
    assert "rim#" in shuffled_columns and "pixels" not in shuffled_columns
    assert not re.search(
        "pixels|first#|second#",
        get_shuffled_columns(locate_changes(first_df, second_df, versions.buckets)),
    )
    assert "pixels" not in get_shuffled_columns(
        infer_blocks(second_df, ModelSettings("stencil"), 1, versions.buckets)
    )
    assert not [
        table for table in session.catalog.listTables() if not table.isTemporary
    ]
    with pytest.raises(LookupError, match="blend"):
        versions.read("blend")
