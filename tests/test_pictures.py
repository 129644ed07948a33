"""Tests for validating, cataloguing, ingesting and tiling image files."""

from dataclasses import replace
from itertools import product

import pytest

from tests.support import plain
from tests.support.picture_files import bmp_file, png_file, make_test_image, tiff_file
from tests.support.plain_files import accepted_files, checked_files
from tests.support.tables import (
    assert_rows_equal,
    at,
    collect_rows,
    select_fields,
    write_tables,
)
from tileloom.functions.grids import Grid, tile_count, tile_grid, tile_pixels
from tileloom.operators.inspection import inspect_files
from tileloom.operators.pictures import validate_headers, decode_pictures
from tileloom.operators.tiling_error import compute_tiling_errors
from tileloom.plans import pictures
from tileloom.settings import DEFAULT_SETTINGS, EDGE_RULES
from tileloom.sources.files import read_folder, read_listed_files
from tileloom.sources.tables import read_table


def valid_files(data_dir):
    return [file for file in checked_files(data_dir) if file["verdict"] == "valid"]


def test_dry_run_reads_headers_only(spark, data_dir):
    expected = [
        select_fields(file, "file_id", "image_id", "extension", "verdict")
        | {
            dim: file[dim] if file["verdict"] in ("size", "valid") else None
            for dim in ("width", "height")
        }
        for file in checked_files(data_dir)
    ]
    assert_rows_equal(pictures.validate_images(spark, data_dir), expected)


def test_catalog_reports_detected_format(spark, data_dir):
    format_by_extension = {
        "jpg": "JPEG",
        "jpeg": "JPEG",
        "tif": "TIFF",
        "tiff": "TIFF",
        "bmp": "BMP",
    }
    expected = [
        select_fields(file, "file_id", "container", "width", "height", "colour_mode")
        | {
            "size_bytes": len(file["content"]),
            "named_format": format_by_extension.get(file["extension"], "PNG"),
            "misnamed": file["container"]
            not in (None, format_by_extension.get(file["extension"], "PNG")),
        }
        for file in checked_files(data_dir)
        if file["content"] is not None
    ]
    assert_rows_equal(pictures.image_header_catalog(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("length", "tile_size", "overlap", "starts"),
    [
        (1024, 256, 0, [0, 256, 512, 768]),
        (1024, 256, 32, [0, 224, 448, 672, 768]),
        (1000, 512, 32, [0, 480, 488]),
        (100, 256, 0, [0]),
        (64, 256, 64, [0]),
        (1024, 256, 256, None),
    ],
)
def test_clamped_grid_start_offsets(spark, length, tile_size, overlap, starts):
    image_df = spark.sql(
        f"SELECT {length} height, {length} width, {tile_size} tile_size, {overlap} overlap"
    )
    assert image_df.select(tile_grid("clamped")["xs"]).first()[0] == starts


@pytest.mark.parametrize("edge", EDGE_RULES)
def test_tile_and_pixel_counts_match_reference_grid(spark, edge):
    cases = list(product((4, 9, 16, 17), (5, 12, 40), (4, 8, 64), (0, 3)))
    sizes_df = spark.createDataFrame(
        cases, "height INT, width INT, tile_size INT, overlap INT"
    )
    for *case, num_tiles, num_pixels in sizes_df.select(
        "*", tile_count(edge), tile_pixels(edge)
    ).collect():
        grid = plain.grid(*case, edge)
        assert (num_tiles, num_pixels) == (
            len(grid),
            sum(height * width for *_, height, width in grid),
        )


def test_planned_grid_matches_reference(spark, data_dir):
    expected = [
        select_fields(file, "file_id")
        | {
            "tile_index": index,
            "x": x,
            "y": y,
            "width": w,
            "height": h,
            "num_tiles": len(grid),
        }
        for file in valid_files(data_dir)
        for grid in [plain.grid(file["height"], file["width"])]
        for index, (y, x, h, w) in enumerate(grid)
    ]
    assert_rows_equal(pictures.plan_tile_grid(spark, data_dir), expected)


def test_tiling_writes_tiles_and_rejected_files(spark, data_dir, root, workspace):
    expected = [
        {"file_id": file["file_id"], "tile_index": index, "x": x, "y": y}
        | plain.summary(file["image"][y:, x:][:h, :w])
        for file in accepted_files(data_dir)
        for index, (y, x, h, w) in enumerate(plain.grid(file["height"], file["width"]))
    ]
    assert_rows_equal(pictures.cut_tiles_clamped(spark, data_dir, root), expected)
    assert (
        workspace.table("picture_tiles")
        .read()
        .filter("sha2(pixels, 256) != sha256")
        .isEmpty()
    )
    verdicts = [
        {"file_id": file["file_id"], "verdict": file["full_verdict"]}
        for file in checked_files(data_dir)
    ]
    rejected_df = workspace.table("rejected_files").read().select("file_id", "verdict")
    assert_rows_equal(
        rejected_df, [row for row in verdicts if row["verdict"] != "valid"]
    )


def test_tiling_costs_match_reference(spark, data_dir):
    expected = []
    for size, overlap, edge in product((256, 512, 1024), (16, 32, 64), EDGE_RULES):
        shapes = [(file["height"], file["width"]) for file in valid_files(data_dir)]
        valid_shapes = [
            s
            for s in shapes
            if edge == "ragged" or overlap < min(size, *s) or max(s) == min(size, *s)
        ]
        tiles = [
            bounds
            for shape in valid_shapes
            for bounds in plain.grid(*shape, size, overlap, edge)
        ]
        num_pixels = sum(height * width for *_, height, width in tiles)
        counts = {
            "pictures": len(valid_shapes),
            "rejected": len(shapes) - len(valid_shapes),
            "tiles": len(tiles),
        }
        overhead = (
            num_pixels / sum(height * width for height, width in valid_shapes)
            if valid_shapes
            else None
        )
        setting = {"tile_size": size, "overlap": overlap, "edge": edge}
        expected.append(
            {**setting, **counts, "tile_pixels": num_pixels, "overhead": overhead}
        )
    assert_rows_equal(pictures.tiling_cost_by_setting(spark, data_dir), expected)


def test_tiling_errors_match_reference(spark, data_dir):
    expected = []
    for file in accepted_files(data_dir):
        untiled = plain.enhance(file["image"])
        for overlap in (
            overlap
            for overlap in (16, 32, 64)
            if overlap < min(file["height"], file["width"])
        ):
            grid = plain.grid(file["height"], file["width"], overlap=overlap)
            abs_diff = abs(plain.enhance_tiled(file["image"], grid) - untiled)
            errors = {
                "changed_samples": (abs_diff > 0).sum(),
                "squared_error": (abs_diff**2).sum(),
            }
            errors["max_difference"] = abs_diff.max()
            expected.append(
                {
                    "file_id": file["file_id"],
                    "overlap": overlap,
                    "num_tiles": len(grid),
                    **errors,
                }
            )
    assert_rows_equal(pictures.tiling_error_by_overlap(spark, data_dir), expected)


def test_tiling_errors_are_independent_of_region_size(spark, awkward_dir, workspace):
    settings = replace(DEFAULT_SETTINGS, tile_size=48)
    valid_df = validate_headers(
        read_table(spark, awkward_dir, "image_files"), settings
    ).filter("verdict = 'valid'")
    inspect_files(valid_df, workspace.store)
    args = valid_df, workspace.store, (4, 16), settings
    assert_rows_equal(
        compute_tiling_errors(*args, region=150), compute_tiling_errors(*args)
    )


def test_rejects_image_too_narrow_for_overlap(spark, tmp_path):
    files = [
        (n, "a", "/a.png", at(), png_file(make_test_image(64, width)))
        for n, width in enumerate((64, 200))
    ]
    data_dir = write_tables(tmp_path, image_files=files)
    verdicts_df = pictures.validate_images(
        spark, data_dir, replace(DEFAULT_SETTINGS, overlap=64)
    )
    assert {row["width"]: row["verdict"] for row in collect_rows(verdicts_df)} == {
        64: "valid",
        200: "overlap",
    }


@pytest.fixture
def folder(tmp_path):
    """Create a directory with one synthetic image in three formats, a hidden copy, and two corrupt files."""
    image = make_test_image(64, 80)
    files = {
        "a.png": png_file(image),
        "deep/50% é/b.v2.TIF": tiff_file(image),
        "c.bmp": bmp_file(image),
    }
    files |= {
        "_hidden.png": png_file(image),
        "deep/cut.png": png_file(image)[:500],
        "empty.png": b"",
    }
    for name, content in files.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(content)
    return str(tmp_path / "in box")


def test_all_formats_decode_to_identical_pixels(spark, folder, workspace):
    settings = replace(DEFAULT_SETTINGS, formats=("png", "tif", "bmp"))
    pictures.ingest_files(read_folder(spark, folder), workspace, settings)
    rasters = collect_rows(workspace.table("rasters").read())
    assert sorted(row["image_id"] for row in rasters) == ["_hidden", "a", "b.v2", "c"]
    assert {row["pixels"] for row in rasters} == {make_test_image(64, 80).tobytes()}


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_each_file_in_folder_gets_unique_id_and_is_validated(spark, tmp_path, pattern):
    png = png_file(make_test_image(64, 64))
    files = {
        "a.png": png,
        "a.tif": png,
        "b.txt": png,
        "empty.png": b"",
        "_under/.c.png": png,
        "50% é/d.png": png,
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    rows = collect_rows(
        pictures.validate_files(read_folder(spark, f"{tmp_path}{pattern}"))
    )
    assert len({row["file_id"] for row in rows}) == len(rows) == len(files)
    failed = {
        row["image_id"]: row["verdict"] for row in rows if row["verdict"] != "valid"
    }
    assert failed == {"b": "format", "empty": "unreadable"}


@pytest.mark.parametrize("edge", EDGE_RULES)
def test_python_grid_matches_spark_grid_expression(spark, edge):
    columns = ("height", "width", "tile_size", "overlap")
    sizes_df = spark.createDataFrame(
        list(product((1, 8, 31), (1, 8, 9, 40), (1, 8, 16), (0, 3, 7))), columns
    )
    for row in collect_rows(sizes_df.withColumn("grid", tile_grid(edge)).dropna()):
        assert Grid.of(row, edge) == Grid(**row["grid"])


def test_large_raster_is_split_into_parts(spark, workspace):
    image = make_test_image(70, 20)
    file_df = spark.createDataFrame(
        [(70, 20, png_file(image))], "height INT, width INT, content BINARY"
    )
    parts = collect_rows(
        decode_pictures(file_df, workspace.store, part_bytes=2000).orderBy("y")
    )
    assert [(part["y"], part["sha256"]) for part in parts] == [
        (0, None),
        (33, None),
        (66, plain.sha256(image)),
    ]
    assert b"".join(part["pixels"] for part in parts) == image.tobytes()


def test_listed_files_not_in_folder_are_marked_missing(spark, folder, workspace):
    verdicts = {
        "/a.png": "valid",
        "/deep/50% é/b.v2.TIF": "valid",
        "/_hidden.png": "valid",
        "/c.bmp": "format",
        "/deep/cut.png": "corrupt",
        "/empty.png": "unreadable",
        "/gone.png": "missing",
        "/deep": "missing",
        "/../in box/a.png": "missing",
    }
    rows = [
        (index, "id", path, at(days=index), path) for index, path in enumerate(verdicts)
    ]
    listing_df = spark.createDataFrame(
        rows, ["file_id", "image_id", "path", "arrived_at", "location"]
    )
    ingested_df = pictures.ingest_files(
        read_listed_files(listing_df, folder), workspace
    )
    assert [
        row["verdict"] for row in collect_rows(ingested_df.orderBy("file_id"))
    ] == list(verdicts.values())
    assert workspace.table("rejected_files").read().count() == 6
    assert (
        sum(
            "arrival_date=2025-09-11" in path
            for path in workspace.table("rasters").read().inputFiles()
        )
        == 1
    )
