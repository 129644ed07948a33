"""Tests for the main enhancement job: results, output files, and recovery from interruptions and write failures."""

import json
import os
import tracemalloc
from collections import Counter
from dataclasses import replace
from datetime import datetime, timezone

import numpy as np
import pytest

from tests.support import plain
from tests.support.java_pictures import convert_image, encode_image
from tests.support.onnx_files import build_conv_model
from tests.support.picture_files import GEO_TAGS, png_file, make_test_image
from tests.support.plain_files import (
    checked_files,
    latest_daily_files,
    enhanced_files,
    parse_json_object,
)
from tests.support.tables import (
    assert_rows_equal,
    at,
    collect_rows,
    select_fields,
    rows_of,
    stored_files,
    write_tables,
)
from tileloom.functions.grids import Grid
from tileloom.kernels import tiff
from tileloom.kernels.decoding import decode_rgb, read_geo_fields
from tileloom.models.registry import load_model
from tileloom.operators.enhancer import Enhancer
from tileloom.operators.pictures import cut
from tileloom.plans import enhancement
from tileloom.plans.records import daily_run_report
from tileloom.settings import DEFAULT_SETTINGS, ModelSettings
from tileloom.sinks.access_log import read_store_calls
from tileloom.sinks.table import Table

PATH_COLUMNS = ("original_path", "enhanced_path", "metadata_path")
METRIC_COLUMNS = ("psnr_db", "ssim", "sha256")
RESULT_COLUMNS = (
    "image_id",
    "run_date",
    "file_id",
    "height",
    "width",
    "num_tiles",
    *METRIC_COLUMNS,
    *PATH_COLUMNS,
)


def write_single_image_table(folder, image, image_id="a"):
    return write_tables(
        folder, image_files=[(1, image_id, "/a.png", at(), png_file(image))]
    )


def get_logged_writes(workspace):
    return collect_rows(read_store_calls(workspace).filter("operation = 'write'"))


@pytest.mark.on_samples
def test_enhance_images_produces_results_files_metadata_and_access_log(
    spark, data_dir, root, workspace
):
    latest_files = latest_daily_files(data_dir)
    assert_rows_equal(
        enhancement.enhance_images(spark, data_dir, root),
        [select_fields(file, *RESULT_COLUMNS) for file in latest_files],
    )

    stored = stored_files(root)
    assert set(stored) == {
        file[column] for file in latest_files for column in PATH_COLUMNS
    }
    for file in latest_files:
        assert stored[file["original_path"]].read_bytes() == file["content"]
        assert (
            plain.sha256(decode_rgb(stored[file["enhanced_path"]].read_bytes()))
            == file["sha256"]
        )
        record = parse_json_object(
            stored[file["metadata_path"]].read_text(encoding="utf-8")
        )
        assert select_fields(
            record, "image_id", "num_tiles", *PATH_COLUMNS
        ) == select_fields(file, "image_id", "num_tiles", *PATH_COLUMNS)
        assert (
            record["original_shape"]
            == record["enhanced_shape"]
            == [file["height"], file["width"], 3]
        )
        assert float(record["metrics"]["psnr_db"]) == pytest.approx(file["psnr_db"])
        assert (
            record["tile_size"],
            record["overlap"],
            record["model"],
            record["error"],
        ) == (512, 32, "filter", None)
        assert (
            0
            <= record["inference_time_sec"]
            <= record["total_time_sec"]
            == round(record["total_time_sec"], 3)
        )
        assert (
            datetime.now(timezone.utc)
            - datetime.fromisoformat(record["processed_at_utc"])
        ).seconds < 600

    assert sorted(row["path"] for row in get_logged_writes(workspace)) == sorted(stored)
    rejects = {
        file["file_id"]: file["full_verdict"]
        for file in checked_files(data_dir)
        if file["image"] is None
    }
    assert {
        row["file_id"]: row["verdict"]
        for row in collect_rows(workspace.table("rejected_files").read())
    } == rejects


def test_distributed_rerun_overwrites_files_with_identical_images(
    spark, awkward_dir, root, workspace
):
    single_task_rows = collect_rows(
        enhancement.enhance_images(spark, awkward_dir, root)
    )
    for path in stored_files(root).values():
        path.write_bytes(b"stale")
    settings = replace(DEFAULT_SETTINGS, task_pixels=5000)
    assert_rows_equal(
        enhancement.enhance_images(spark, awkward_dir, root, settings), single_task_rows
    )

    stored = stored_files(root)
    assert (
        len(stored)
        == 3 * len(single_task_rows)
        == 3 * workspace.table("picture_records").read().count()
    )
    for file in latest_daily_files(awkward_dir):
        assert stored[file["original_path"]].read_bytes() == file["content"]
        assert (
            plain.sha256(decode_rgb(stored[file["enhanced_path"]].read_bytes()))
            == file["sha256"]
        )


@pytest.mark.parametrize("task_pixels", [0, 10**7])
@pytest.mark.parametrize(
    ("edge", "blending"), [("clamped", "average"), ("ragged", "none")]
)
def test_custom_tiling_and_downsampled_metrics_match_reference(
    spark, tmp_path, edge, blending, task_pixels
):
    image = make_test_image(301, 277)
    overrides = {
        "tile_size": 100,
        "overlap": 30,
        "halve_metrics_above": 1000,
        "task_pixels": task_pixels,
    }
    settings = replace(DEFAULT_SETTINGS, edge=edge, blending=blending, **overrides)
    expected_image = plain.enhance_tiled(
        image, plain.grid(301, 277, 100, 30, edge), blending
    )
    expected = plain.metrics(
        plain.downsample_rounded(image), plain.downsample_rounded(expected_image)
    ) | {"sha256": plain.sha256(expected_image)}
    enhanced_df = enhancement.enhance_images(
        spark, write_single_image_table(tmp_path, image), settings=settings
    )
    assert_rows_equal(enhanced_df.select(*METRIC_COLUMNS), [expected])


@pytest.mark.parametrize("task_pixels", [0, 10**7])
def test_failed_tiles_are_reported_and_passed_through_unchanged(
    spark, tmp_path, root, task_pixels
):
    image = make_test_image(300, 300)
    settings = replace(
        DEFAULT_SETTINGS,
        tile_size=170,
        model=ModelSettings("stencil16"),
        task_pixels=task_pixels,
    )
    (row,) = collect_rows(
        enhancement.enhance_images(
            spark, write_single_image_table(tmp_path, image), root, settings
        )
    )
    assert select_fields(row, *METRIC_COLUMNS) == {
        "psnr_db": float("inf"),
        "ssim": 1.0,
        "sha256": plain.sha256(image),
    }
    assert (
        json.loads(stored_files(root)[row["metadata_path"]].read_text())["error"]
        == "the model failed on 4 tiles"
    )


@pytest.mark.parametrize(
    ("side", "pictures", "spread"),
    [(2000, 1, False), (10_000, 3, True), (10_000, 5000, False)],
)
def test_only_straggler_images_are_split_across_tasks(
    spark, workspace, side, pictures, spread
):
    sizes_df = spark.range(pictures).selectExpr(
        f"{side} height", f"{side} width", "512 tile_size", "32 overlap"
    )
    assert (
        Enhancer(DEFAULT_SETTINGS, workspace.store).spread_above(sizes_df) is not None
    ) == spread


def test_rejects_path_traversal_in_image_id(spark, tmp_path, root, workspace):
    enhancement.enhance_images(
        spark,
        write_single_image_table(
            tmp_path / "in", make_test_image(64, 64), "../../../../out"
        ),
        root,
    )
    assert not list(tmp_path.rglob("out*"))
    record = workspace.table("picture_records").read().first()
    assert (
        "not a path inside the store" in record["error"]
        and "the fallback failed too" in record["error"]
    )
    assert [record[column] for column in PATH_COLUMNS] == [None] * 3


def test_pretrained_network_removes_impulse_noise(spark, tmp_path, root):
    clean = plain.blur(make_test_image(90, 120)).astype(np.uint8)
    noisy = np.where(
        np.random.default_rng(0).random((90, 120, 1)) < 0.03, 255, clean
    ).astype(np.uint8)
    settings = replace(DEFAULT_SETTINGS, model=ModelSettings("pretrained"))
    (row,) = collect_rows(
        enhancement.enhance_images(
            spark, write_single_image_table(tmp_path, noisy), root, settings
        )
    )
    model = load_model(settings.model)
    expected = plain.enhance_tiled(
        noisy, plain.grid(90, 120), tile_filter=lambda tile: model([tile])[0]
    )
    assert row["sha256"] == plain.sha256(expected)
    assert (
        plain.metrics(clean, expected)["psnr_db"]
        > plain.metrics(clean, noisy)["psnr_db"] + 6
    )


def test_configured_network_is_used_and_recorded_and_unknown_name_raises(
    spark, tmp_path, root
):
    weights = np.zeros((3, 3, 3, 3))
    image = make_test_image(70, 200)
    weights[:, :, 1, 1] = -np.eye(3)
    inverting_model = (
        "relief_base",
        "enhance",
        build_conv_model(weights, np.full(3, 255.5 / 255)),
    )
    data_dir = write_tables(
        tmp_path,
        image_files=[(1, "a", "/a.png", at(), png_file(image))],
        model_files=[inverting_model],
    )
    result = enhancement.enhance_images_pretrained(spark, data_dir, root).first()
    assert result.sha256 == plain.sha256(255 - image)
    assert (
        json.loads(stored_files(root)[result.metadata_path].read_text())["model"]
        == "relief_base"
    )
    invalid_settings = replace(
        DEFAULT_SETTINGS, model=ModelSettings(network="releif_base")
    )
    with pytest.raises(LookupError, match="releif_base"):
        enhancement.enhance_images_pretrained(
            spark, data_dir, settings=invalid_settings
        )


def test_archive_encodings_are_enhanced_and_originals_preserved(
    spark, tmp_path, root, workspace
):
    image = make_test_image(70, 90)
    files = {
        "lzw.tif": encode_image(image, "tif", compression="LZW"),
        "progressive.jpg": encode_image(image, "jpg", progressive=True),
        "interlaced.png": encode_image(image, "png", progressive=True),
    }
    rows = [
        (name, content[:end]) for name, content in files.items() for end in (None, -300)
    ]
    rows = [
        (file_id, name, f"/{name}", at(), content)
        for file_id, (name, content) in enumerate(rows)
    ]
    results = collect_rows(
        enhancement.enhance_archive_files(
            spark, write_tables(tmp_path, archive_files=rows), root
        )
    )
    assert sorted(row["file_id"] for row in results) == [0, 2, 4]
    assert [
        row["verdict"] for row in collect_rows(workspace.table("rejected_files").read())
    ] == ["corrupt"] * 3
    for row in results:
        content = files[row["image_id"]]
        expected = plain.enhance_tiled(
            decode_rgb(convert_image(content, "png")), plain.grid(70, 90)
        )
        assert row["sha256"] == plain.sha256(expected)
        assert stored_files(root)[row["original_path"]].read_bytes() == content


def test_blending_heavily_overlapping_tiles_uses_bounded_memory(workspace):
    image = make_test_image(600, 600)
    metadata = {
        "height": 600,
        "width": 600,
        "tile_size": 256,
        "overlap": 240,
        "blending": "gaussian",
    }
    enhancer = Enhancer(
        replace(DEFAULT_SETTINGS, model=ModelSettings("identity")), workspace.store
    )
    tiles = cut({"picture": metadata}, [image], Grid.of(metadata, "clamped"))
    tracemalloc.start()
    try:
        bands = list(enhancer._blend_bands({"picture": metadata}, tiles, Counter()))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (np.concatenate(bands) == image).all()
    assert peak_bytes < 30 * image.size


def test_unchanged_image_is_counted_in_daily_report(spark, tmp_path, root):
    uniform_image = np.full((64, 64, 3), 9, np.uint8)
    path = (
        enhancement.enhance_images(
            spark, write_single_image_table(tmp_path / "in", uniform_image), root
        )
        .first()
        .metadata_path
    )
    records_dir = write_tables(
        tmp_path / "records",
        run_records=[(1, at(), stored_files(root)[path].read_text())],
    )
    assert daily_run_report(spark, records_dir).first().unchanged == 1


def test_resume_processes_only_incomplete_images(spark, data_dir, root):
    listing = {
        row["path"]: row
        for row in rows_of(data_dir, "stored_files")
        if row["size_bytes"] > 0
    }
    expected, expected_paths = [], set()
    for file in latest_daily_files(data_dir):
        files_present = sum(
            file[column] in listing
            and listing[file[column]]["modified_at"] >= file["arrived_at"]
            for column in PATH_COLUMNS
        )
        action = ("new", "redone", "redone", "skipped")[files_present]
        outcome = {
            "files_present": files_present,
            "action": action,
            "sha256": None if files_present == 3 else file["sha256"],
        }
        expected.append(
            select_fields(file, "image_id", "run_date", "file_id") | outcome
        )
        expected_paths |= {file[column] for column in PATH_COLUMNS if files_present < 3}
    assert_rows_equal(
        enhancement.enhance_images_resume(spark, data_dir, root), expected
    )
    assert set(stored_files(root)) == expected_paths


def test_restart_skips_completed_images_and_rewrites_invalid_outputs(
    spark, awkward_dir, root
):
    first_run_rows = collect_rows(
        enhancement.enhance_images_resume(spark, awkward_dir, root)
    )
    stored = stored_files(root)
    completed_files = [
        file
        for file in latest_daily_files(awkward_dir)
        if file["metadata_path"] in stored
    ]
    output_paths = [
        [stored[file[column]] for column in PATH_COLUMNS] for file in completed_files
    ]
    # Inject a different synthetic fault into the outputs of each of five images.
    output_paths[0][2].unlink()
    output_paths[1][1].write_bytes(b"")
    output_paths[2][0].unlink()
    os.utime(output_paths[3][1], (0, 0))
    output_paths[4][2].write_text('{"file_id": ')
    mtimes = {
        name: path.stat().st_mtime_ns for name, path in stored_files(root).items()
    }

    assert_rows_equal(
        enhancement.enhance_images_resume(spark, awkward_dir, root), first_run_rows
    )
    rewritten = {
        path
        for name, path in stored.items()
        if path.stat().st_mtime_ns != mtimes.get(name)
    }
    assert (
        rewritten
        == {path for paths in output_paths[:5] for path in paths}
        != set(stored.values())
    )


def test_interrupt_before_upsert_loses_no_records_or_log_entries(
    spark, tmp_path, root, workspace, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    data_dir = write_single_image_table(tmp_path, np.full((64, 64, 3), 9, np.uint8))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "upsert", raise_interrupt)
        enhancement.enhance_images(spark, data_dir, root)
    resumed = enhancement.enhance_images_resume(spark, data_dir, root).first()
    (record,) = collect_rows(workspace.table("picture_records").read())
    assert (record["sha256"], record["metrics"]["psnr_db"]) == (
        resumed.sha256,
        float("inf"),
    )
    assert len(get_logged_writes(workspace)) == 3


def test_rejected_writes_use_fallback_directory(spark, data_dir, root, workspace):
    writes = [
        entry
        for entry in rows_of(data_dir, "access_log")
        if entry["operation"] == "write"
    ]
    rejected_paths = {entry["path"] for entry in writes if not entry["success"]}
    expected = []
    primary_paths = set()
    fallback_hashes = {}
    for file in latest_daily_files(data_dir):
        planned_paths = [file[column] for column in PATH_COLUMNS]
        failed_path = next(
            (path for path in planned_paths if path in rejected_paths), None
        )
        primary_paths |= set(
            planned_paths[: planned_paths.index(failed_path)]
            if failed_path
            else planned_paths
        )
        outcome = {
            "local_fallback": bool(failed_path),
            "failed_path": failed_path,
            "enhanced_path": file["enhanced_path"],
        }
        if failed_path:
            outcome["enhanced_path"] = (
                f"/app/data/local_output/{file['image_id']}_enhanced.png"
            )
            fallback_hashes[outcome["enhanced_path"]] = file["sha256"]
        expected.append(
            select_fields(file, "image_id", "run_date", *METRIC_COLUMNS) | outcome
        )

    results_df = enhancement.enhance_images_store_fallback(spark, data_dir, root)
    assert_rows_equal(results_df.drop("error"), expected)
    assert results_df.filter("local_fallback = (error IS NULL)").isEmpty()
    stored = stored_files(root)
    assert set(stored) == primary_paths | set(fallback_hashes)
    assert {
        path: plain.sha256(decode_rgb(stored[path].read_bytes()))
        for path in fallback_hashes
    } == fallback_hashes
    log = get_logged_writes(workspace)
    assert {entry["path"] for entry in log if entry["success"]} == set(stored)
    assert {entry["path"] for entry in log if not entry["success"]} == {
        row["failed_path"] for row in expected
    } - {None}
    assert workspace.table("picture_records").read().filter(
        "metrics.ssim IS NOT NULL"
    ).count() == len(expected)


@pytest.mark.parametrize("task_pixels", [0, 10**7])
def test_filesystem_write_error_uses_fallback_directory(
    spark, tmp_path, root, workspace, task_pixels
):
    workspace.store.write("/data/output", [b"a file where the folder should be"])
    settings = replace(DEFAULT_SETTINGS, task_pixels=task_pixels)
    data_dir = write_single_image_table(tmp_path, make_test_image(70, 90))
    (row,) = collect_rows(
        enhancement.enhance_images_store_fallback(spark, data_dir, root, settings)
    )
    assert row["failed_path"] == "/data/output/2025-09-10/a_enhanced.png"
    assert (
        plain.sha256(decode_rgb(stored_files(root)[row["enhanced_path"]].read_bytes()))
        == row["sha256"]
    )
    record = workspace.table("picture_records").read().first()
    assert (
        record["local_fallback"]
        and record["error"]
        and record["original_path"]
        and not record["metadata_path"]
    )


def test_enhancement_preserves_georeferencing(spark, data_dir, root):
    expected, expected_geo_fields = [], {}
    for file in (
        file for file in enhanced_files(data_dir) if file["container"] == "TIFF"
    ):
        tags = {tag: values for tag, _, values in tiff.read_fields(file["content"])}
        if 33550 in tags and 33922 in tags:
            (sx, sy, _), (i, j, _, x, y, _) = tags[33550], tags[33922][:6]
            geo_keys = tags.get(34735, ())
            west, north = x - i * sx, y + j * sy
            east = west + file["width"] * sx
            south = north - file["height"] * sy
            bounds = {"west": west, "east": east, "north": north, "south": south}
            crs_code = dict(zip(geo_keys[4::4], geo_keys[7::4], strict=True)).get(3072)
            expected.append(
                select_fields(file, "file_id", "height", "width", "sha256")
                | bounds
                | {"crs_code": crs_code}
            )
            expected_geo_fields[f"/data/output/georeferenced/{file['file_id']}.tif"] = (
                read_geo_fields(file["content"])
            )
    assert_rows_equal(
        enhancement.enhance_georeferenced_images(spark, data_dir, root), expected
    )
    assert {
        name: read_geo_fields(path.read_bytes())
        for name, path in stored_files(root).items()
    } == expected_geo_fields


def test_georeferenced_bounds_match_hand_computed_values(spark, awkward_dir):
    settings = replace(DEFAULT_SETTINGS, task_pixels=0)
    row = (
        enhancement.enhance_georeferenced_images(spark, awkward_dir, settings=settings)
        .filter("height = 100")
        .first()
    )
    assert (row.west, row.east, row.north, row.south) == (
        499980.5,
        500640.5,
        7000060.25,
        6998060.25,
    )
    assert row.crs_code == GEO_TAGS[34735][1][-1]


CRASHING_MODEL_SOURCE = """
import os

from pyspark import TaskContext
from tileloom.kernels.filters import enhance


def load(settings):
    def run(tiles):
        if tiles[0].shape[0] == 512 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return [enhance(tile) for tile in tiles]

    return run
"""


def test_task_retry_after_worker_crash_is_idempotent(
    spark, awkward_dir, tmp_path, root, workspace
):
    (tmp_path / "dying_model.py").write_text(CRASHING_MODEL_SOURCE)
    spark.sparkContext.addPyFile(str(tmp_path / "dying_model.py"))
    settings = replace(DEFAULT_SETTINGS, model=ModelSettings("dying_model:load"))
    latest_files = latest_daily_files(awkward_dir)
    results_df = enhancement.enhance_images(spark, awkward_dir, root, settings)
    assert_rows_equal(
        results_df, [select_fields(file, *RESULT_COLUMNS) for file in latest_files]
    )
    assert (
        len(stored_files(root))
        == len(get_logged_writes(workspace))
        == 3 * len(latest_files)
    )
    report = workspace.table("enhance_report").read().first()
    assert (report["processed"], report["tiles"]) == (
        len(latest_files),
        sum(file["num_tiles"] for file in latest_files),
    )
