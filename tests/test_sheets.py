"""Tests for exporting mosaics as TIFF sheets. All map coordinates are synthetic."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.support import plain
from tests.support.java_pictures import convert_image
from tests.support.picture_files import make_test_image, tiff_file
from tests.support.plain_mosaics import blocks, group_by_mosaic, current_tiles
from tests.support.tables import assert_rows_equal, collect_rows
from tileloom.cli import main
from tileloom.kernels import tiff
from tileloom.kernels.decoding import decode_rgb
from tileloom.plans import mosaics
from tileloom.sinks.sheets import write_sheets

SCALE = 33550
TIE_POINTS = 33922
TRANSFORMATION = 34264


def pixel_to_map_coords(content, y, x):
    """Return the map coordinates of a pixel, or None if the TIFF is not georeferenced."""
    tags = {tag: values for tag, _, values in tiff.read_fields(content)}
    if TRANSFORMATION in tags:
        return tuple(np.reshape(tags[TRANSFORMATION], (4, 4))[:2] @ [x, y, 0, 1])
    if TIE_POINTS in tags:
        column, row, _, easting, northing, _ = tags[TIE_POINTS]
        return (
            easting + (x - column) * tags[SCALE][0],
            northing - (y - row) * tags[SCALE][1],
        )
    return None


def test_sheets_contain_all_blocks_and_fill_gaps_with_black(spark, data_dir, root):
    sheets, expected = defaultdict(dict), []
    for mosaic_id, tiles in group_by_mosaic(current_tiles(data_dir)).items():
        for (row, column), block in blocks(tiles).items():
            sheets[mosaic_id, row // 4, column // 4][
                256 * row, 256 * column
            ] = block.data
    exported_df = mosaics.export_mosaic_sheets(spark, data_dir, root, side=1024)
    for (mosaic_id, row, column), sheet_blocks in sheets.items():
        top, left = map(min, zip(*sheet_blocks))
        bottom, right = map(
            max,
            zip(
                *(
                    (y + len(block), x + block.shape[1])
                    for (y, x), block in sheet_blocks.items()
                )
            ),
        )
        image = np.zeros((bottom - top, right - left, 3), int)
        path = f"/{mosaic_id}/{row}_{column}.tif"
        for (y, x), block in sheet_blocks.items():
            image[y - top :, x - left :][:256, :256] = block
        assert np.array_equal(
            decode_rgb(Path(f"{root}/data/sheets/blended{path}").read_bytes()), image
        )
        expected.append(
            {
                "mosaic_id": mosaic_id,
                "sheet_y": row,
                "sheet_x": column,
                "path": f"/data/sheets/blended{path}",
            }
            | {"y": top, "x": left, "height": bottom - top, "width": right - left}
            | {"georeferenced": False, "sha256": plain.sha256(image)}
        )
    assert_rows_equal(exported_df, expected)


def test_import_to_export_enhances_images_and_preserves_georeferencing(
    spark, tmp_path, root, workspace
):
    image = make_test_image(300, 520)
    rotated_transform = [
        8.0,
        6,
        0,
        500_000,
        6,
        -8,
        0,
        7_000_000,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    files = {
        "tied": tiff_file(
            image,
            extra={
                SCALE: ("d", [10, 20, 0]),
                TIE_POINTS: ("d", [1, 2, 0, 4e5, 6e6, 0]),
            },
        ),
        "turned": tiff_file(
            image, ">", extra={TRANSFORMATION: ("d", rotated_transform)}
        ),
        "nowhere": tiff_file(image),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    for command in (
        ["import-tiffs", "--folder", str(tmp_path / "in")],
        ["infer", "imported", "better"],
        ["changes", "imported", "better"],
        ["export", "better", "--side", "256"],
    ):
        assert main([*command, "--output-root", root], spark) == 0

    names = dict(
        spark.createDataFrame(zip(files), "name STRING")
        .selectExpr("xxhash64('/' || name)", "*")
        .collect()
    )
    sheets = collect_rows(workspace.table("sheets_better").read())
    enhanced = plain.enhance(image.astype(int))
    assert len(sheets) == 3 * 2 * 3
    for sheet in sheets:
        content = Path(root + sheet["path"]).read_bytes()
        name = names[sheet["mosaic_id"]]
        y = sheet["y"]
        x = sheet["x"]
        assert np.array_equal(
            decode_rgb(convert_image(content, "png")), enhanced[y:, x:][:256, :256]
        )
        assert pixel_to_map_coords(content, 3, 5) == pixel_to_map_coords(
            files[name], y + 3, x + 5
        )
        assert (
            sheet["georeferenced"]
            == (name != "nowhere")
            == (pixel_to_map_coords(content, 0, 0) is not None)
        )


@pytest.mark.parametrize("side", [0, 300, 1 << 15])
def test_rejects_invalid_sheet_sizes(side):
    with pytest.raises(ValueError, match="multiple of 256"):
        write_sheets(None, None, None, "/sheets", side)
