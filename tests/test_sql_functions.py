"""Tests for the Spark SQL tiling functions."""

import re
from dataclasses import replace
from itertools import product

import pytest

from tests.support import plain
from tests.support.plain_files import checked_files
from tests.support.tables import assert_rows_equal, rows_of
from tileloom.plans import statements
from tileloom.settings import DEFAULT_SETTINGS, EDGE_RULES
from tileloom.sql_functions import register_sql_functions


@pytest.fixture
def sql(spark):
    register_sql_functions(spark)
    return lambda statement: [tuple(row) for row in spark.sql(statement).collect()]


def places(*args):
    columns = "tile_index", "y", "x", "height", "width"
    return [
        dict(zip(columns, (index, *bounds)))
        for index, bounds in enumerate(plain.grid(*args))
    ]


@pytest.mark.parametrize(
    ("arguments", "starts"),
    [
        ("1024, 256, 0", [0, 256, 512, 768]),
        ("1024, 256, 32", [0, 224, 448, 672, 768]),
        ("100, 256, 0", [0]),
        ("1000", [0, 480, 488]),
        ("992, edge => 'ragged'", [0, 480, 960]),
        ("NULL", []),
    ],
)
def test_tile_starts_returns_offsets_along_one_axis(sql, arguments, starts):
    assert sql(f"SELECT * FROM tile_starts({arguments})") == list(enumerate(starts))


@pytest.mark.parametrize("arguments", ["256, 256", "256, -1", "256, 0, 'padded'"])
def test_invalid_grid_fails_grid_fits_and_raises_in_tile_starts(sql, arguments):
    assert sql(f"SELECT grid_fits(1024, 1024, {arguments})") == [(False,)]
    with pytest.raises(Exception, match="grid of 1024 by 1024 has tiles of 256"):
        sql(f"SELECT * FROM tile_starts(1024, {arguments})")


def test_tile_grid_supports_per_row_settings(spark, sql):
    cases = list(product((4, 9, 16, 17), (5, 40), (4, 8, 64), (0, 3), EDGE_RULES))
    spark.createDataFrame(
        cases, "h INT, w INT, size INT, lap INT, rule STRING"
    ).createOrReplaceTempView("cases")
    expected = [(*case, *bounds.values()) for case in cases for bounds in places(*case)]
    assert sorted(
        sql("SELECT * FROM cases, LATERAL tile_grid(h, w, size, lap, rule)")
    ) == sorted(expected)


def test_invalid_bytes_return_no_rows_or_null(sql):
    assert (
        sql("SELECT * FROM picture_header(X'00')")
        == sql("SELECT * FROM cut_tiles(X'0102', 1, 1)")
        == []
    )
    assert sql(
        "SELECT enhance_pixels(X'0102', 1), enhance_pixels(binary(NULL), 1)"
    ) == [(None, None)]


@pytest.mark.on_samples
def test_both_grids_are_computed_without_joins_shuffles_or_python_udfs(spark, data_dir):
    expected = [
        {"file_id": file["file_id"], "edge": edge, **bounds}
        for file in checked_files(data_dir)
        if file["container"]
        and all(64 <= file[dim] <= 16384 for dim in ("height", "width"))
        for edge in EDGE_RULES
        for bounds in places(file["height"], file["width"], 512, 32, edge)
    ]
    grids_df = statements.tile_grids_by_sql(spark, data_dir)
    assert_rows_equal(grids_df, expected)
    assert not re.search(
        "Join|Exchange|Python", grids_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("edge", EDGE_RULES)
def test_rasters_are_tiled_and_enhanced(spark, data_dir, edge):
    expected = []
    for pair in rows_of(data_dir, "image_pairs"):
        image = plain.parse_image(
            pair["processed"], pair["processed_height"], pair["processed_width"]
        )
        if image is not None and (edge == "ragged" or min(image.shape[:2]) > 4):
            for bounds in places(*image.shape[:2], 100, 4, edge):
                tile = image[bounds["y"] :, bounds["x"] :][
                    : bounds["height"], : bounds["width"]
                ]
                digests = {
                    "sha256": plain.sha256(tile),
                    "enhanced_sha256": plain.sha256(plain.enhance(tile)),
                }
                expected.append({"pair_id": pair["pair_id"], **bounds, **digests})
    settings = replace(DEFAULT_SETTINGS, tile_size=100, overlap=4, edge=edge)
    tiles_df = statements.enhance_rasters_by_sql(spark, data_dir, settings)
    assert_rows_equal(tiles_df, expected)
    assert not re.search(
        "Join|Exchange", tiles_df._jdf.queryExecution().executedPlan().toString()
    )
