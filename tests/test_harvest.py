"""Tests for selecting, fetching, rendering and enhancing radar scenes."""

from collections import Counter

import numpy as np
import pytest

from tests.support import awkward_tables, plain, plain_scenes
from tests.support.tables import (
    assert_rows_equal,
    at,
    collect_rows,
    select_fields,
    rows_of,
    stored_files,
    write_tables,
)
from tileloom.folders import Folder
from tileloom.kernels import png
from tileloom.plans import harvest
from tileloom.settings import HarvestRequest
from tileloom.workspace import Workspace


def read_png_samples(path):
    return np.concatenate([*png.bands(path.read_bytes())])


def test_harvest_outcomes_match_reference(spark, data_dir):
    candidates = plain_scenes.candidates(data_dir)
    counts = Counter(scene["outcome"] for scene in candidates)
    expected = [
        select_fields(scene, "prefix", "scene_name", "outcome", "downloaded")
        | {"outcome_count": counts[scene["outcome"]]}
        for scene in candidates
    ]
    assert_rows_equal(harvest.harvest_outcomes(spark, data_dir), expected)


def test_selected_scenes_are_rendered_and_reported(spark, data_dir, root, workspace):
    selected_scenes = plain_scenes.selected_scenes(data_dir)
    expected = [
        {
            **select_fields(scene, "scene_name", "prefix"),
            "fetch_objects": 0 if scene["downloaded"] else scene["objects"],
            "fetch_bytes": 0 if scene["downloaded"] else scene["total_bytes"],
            **select_fields(plain.summary(scene["grey"]), "height", "width", "sha256"),
            "image_path": plain_scenes.image_path(scene["scene_name"]),
        }
        for scene in selected_scenes
    ]
    assert_rows_equal(harvest.harvest_scenes(spark, data_dir, root), expected)

    stored = stored_files(root)
    assert all(
        plain.sha256(read_png_samples(stored[row["image_path"]])) == row["sha256"]
        for row in expected
    )
    fetch_prefixes = tuple(
        scene["prefix"] for scene in selected_scenes if not scene["downloaded"]
    )
    object_keys = [row["object_key"] for row in rows_of(data_dir, "scene_objects")]
    fetch_keys = [
        row["object_key"] for row in collect_rows(workspace.table("fetch_list").read())
    ]
    assert sorted(fetch_keys) == sorted(
        key
        for key in object_keys
        if key.startswith(fetch_prefixes) and not key.endswith("/")
    )
    report = workspace.table("harvest_report").read().first()
    assert (report["examined"], report["rendered"]) == (
        len(plain_scenes.candidates(data_dir)),
        len(selected_scenes),
    )


def test_restart_resumes_same_selection_without_rerendering(
    spark, awkward_dir, tmp_path, root, monkeypatch
):
    request = HarvestRequest(max_scenes=2)
    original_create = Folder.create

    def interrupt_after_rendering(folder, path, content):
        if folder.root.endswith("/harvested_scenes"):
            raise KeyboardInterrupt
        original_create(folder, path, content)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "create", interrupt_after_rendering)
        harvest.harvest_scenes(spark, awkward_dir, root, request)
    selected_scenes = plain_scenes.selected_scenes(awkward_dir, 2)
    completed_path, deleted_path = (
        plain_scenes.image_path(scene["scene_name"]) for scene in selected_scenes
    )
    for path in (deleted_path, f"{deleted_path}.json"):
        stored_files(root)[path].unlink()
    original_mtime = stored_files(root)[completed_path].stat().st_mtime_ns

    tables = awkward_tables.build_edge_case_tables()
    tables["stored_files"].append((completed_path, 1, at()))
    resumed_rows = collect_rows(
        harvest.harvest_scenes(spark, write_tables(tmp_path, **tables), root, request)
    )
    assert {row["sha256"] for row in resumed_rows} == {
        plain.sha256(scene["grey"]) for scene in selected_scenes
    }
    assert (
        deleted_path in stored_files(root)
        and stored_files(root)[completed_path].stat().st_mtime_ns == original_mtime
    )
    report = Workspace(spark, root).table("harvest_report").read().first()
    assert (report["examined"], report["processed"]) == (
        len(plain_scenes.candidates(awkward_dir)),
        2,
    )


def test_request_filters_scenes_by_area(spark, awkward_dir):
    outcomes_df = harvest.harvest_outcomes(
        spark, awkward_dir, HarvestRequest(areas=("thin",))
    )
    assert [
        row["scene_name"]
        for row in collect_rows(outcomes_df.filter("outcome = 'ready'"))
    ] == ["half"]


def test_harvested_scenes_are_enhanced(spark, data_dir, root, workspace):
    expected = []
    for scene in plain_scenes.selected_scenes(data_dir):
        image = scene["grey"].repeat(3, axis=2)
        height, width, _ = image.shape
        outcome = {
            "status": "size",
            **dict.fromkeys(("num_tiles", "psnr_db", "ssim", "sha256")),
        }
        if 64 <= min(height, width) and max(height, width) <= 16384:
            placements = plain.grid(height, width)
            result = plain.enhance_tiled(image, placements)
            outcome.update(
                status="enhanced",
                num_tiles=len(placements),
                sha256=plain.sha256(result),
            )
            outcome.update(plain.metrics(image, result))
        expected.append(
            {
                "scene_name": scene["scene_name"],
                "height": height,
                "width": width,
                **outcome,
            }
        )
    assert_rows_equal(harvest.enhance_harvested_scenes(spark, data_dir, root), expected)
    stored = stored_files(root)
    for record in collect_rows(
        workspace.table("scene_records").read().filter("status = 'enhanced'")
    ):
        assert (
            plain.sha256(read_png_samples(stored[record["enhanced_path"]]))
            == record["sha256"]
        )


def test_download_plan_lists_missing_and_size_mismatched_objects(spark, data_dir):
    local_sizes = {
        row["path"]: row["size_bytes"] for row in rows_of(data_dir, "stored_files")
    }
    target_prefixes = {
        scene["prefix"] for scene in plain_scenes.scenes(data_dir) if scene["areas"]
    }
    expected = []
    for row in rows_of(data_dir, "scene_objects"):
        key_parts = row["object_key"].split("/")
        path = "/data/scenes/" + "/".join(key_parts[6:])
        if (
            "/".join(key_parts[:7]) + "/" in target_prefixes
            and key_parts[7:]
            and key_parts[-1]
            and local_sizes.get(path) != row["size_bytes"]
        ):
            mismatch = {
                "reason": "size_differs" if path in local_sizes else "absent",
                "local_bytes": local_sizes.get(path),
            }
            target = {"scene_name": key_parts[6], "local_path": path}
            expected.append(
                select_fields(row, "object_key", "size_bytes") | target | mismatch
            )
    assert_rows_equal(harvest.scene_download_plan(spark, data_dir), expected)


def test_sample_is_numbered_sequentially_without_duplicates(spark, data_dir):
    dates_by_prefix = {
        scene["prefix"]: scene["acq_date"]
        for scene in plain_scenes.candidates(data_dir)
    }
    sampled_rows = collect_rows(harvest.sample_scenes(spark, data_dir))
    assert sorted(row["draw_no"] for row in sampled_rows) == list(
        range(1, min(100, len(dates_by_prefix)) + 1)
    )
    assert len({row["prefix"] for row in sampled_rows}) == len(sampled_rows)
    assert all(
        (row["acq_date"], row["candidates"])
        == (dates_by_prefix[row["prefix"]], len(dates_by_prefix))
        for row in sampled_rows
    )


def test_sample_is_deterministic_and_unbiased_by_daily_volume(spark, tmp_path):
    keys = [
        f"GRD/2025/9/{day}/EW/DH/s{n}/x"
        for day, num_scenes in ((10, 9000), (11, 1000))
        for n in range(num_scenes)
    ]
    objects = [(key, 1, at(), None) for key in keys]
    forward_dir = write_tables(tmp_path / "forwards", scene_objects=objects)
    sampled_rows = collect_rows(harvest.sample_scenes(spark, forward_dir, size=200))
    assert sum(row["acq_date"].day == 11 for row in sampled_rows) == pytest.approx(
        100, abs=25
    )
    reversed_dir = write_tables(tmp_path / "backwards", scene_objects=objects[::-1])
    assert_rows_equal(
        harvest.sample_scenes(spark, reversed_dir, size=200), sampled_rows
    )
    assert (
        collect_rows(harvest.sample_scenes(spark, forward_dir, size=200, seed=1))
        != sampled_rows
    )
