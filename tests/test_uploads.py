"""Tests for accepting and processing uploads."""

import hashlib
import json
from dataclasses import replace

import numpy as np
import pytest

from tests.support import plain
from tests.support.awkward_tables import job
from tests.support.picture_files import png_file, make_test_image, tiff_file
from tests.support.plain_files import (
    checked_uploads,
    queued_uploads,
    upload_grid,
    upload_outcomes,
)
from tests.support.tables import (
    assert_rows_equal,
    at,
    collect_rows,
    select_fields,
    stored_files,
    write_tables,
)
from tileloom.kernels import tiff
from tileloom.kernels.decoding import decode_rgb
from tileloom.plans import uploads
from tileloom.settings import DEFAULT_SETTINGS

SETTING_COLUMNS = ("tile_size", "overlap", "blending", "use_mock")


def processed(data_dir):
    return [
        outcome
        for outcome in upload_outcomes(data_dir)
        if outcome["status"] != "refused"
    ]


def test_accepted_files_are_stored_and_queued_once(spark, data_dir, root, workspace):
    expected, expected_files = [], {}
    for upload in checked_uploads(data_dir):
        row = select_fields(upload, "job_id", "status") | {
            "size_bytes": len(upload["content"])
        }
        row["stored_path"] = row["file_sha256"] = None
        if upload["status"] == "queued":
            row["stored_path"] = (
                f"/data/processed/uploads/{upload['job_id']}/{upload['filename'].split('/')[-1]}"
            )
            row["file_sha256"] = hashlib.sha256(upload["content"]).hexdigest()
            expected_files[row["stored_path"]] = upload["content"]
        expected.append(row)
    for _ in range(2):
        assert_rows_equal(uploads.accept_uploads(spark, data_dir, root), expected)
    assert {
        name: path.read_bytes() for name, path in stored_files(root).items()
    } == expected_files
    assert sorted(
        row["stored_path"] for row in collect_rows(workspace.table("job_queue").read())
    ) == sorted(expected_files)
    assert workspace.table("refused_uploads").read().count() == len(expected) - len(
        expected_files
    )


def test_upload_is_not_queued_on_storage_error(spark, tmp_path, root, workspace):
    data_dir = write_tables(
        tmp_path, uploads=[(job(1), at(), "n" * 300 + ".png", None, b"x")]
    )
    assert (
        uploads.accept_uploads(spark, data_dir, root).first()["status"] == "store_error"
    )
    assert workspace.table("job_queue").read().isEmpty()
    assert not stored_files(root)


def test_effective_settings(spark, data_dir):
    expected = [
        select_fields(upload, "job_id", *SETTING_COLUMNS, "usable")
        for upload in queued_uploads(data_dir)
    ]
    assert_rows_equal(uploads.resolve_upload_params(spark, data_dir), expected)


def test_ragged_tiles(spark, data_dir):
    expected = [
        select_fields(upload, "job_id")
        | {"tile_index": index, "x": x, "y": y}
        | plain.summary(upload["image"][y:, x:][:h, :w])
        for upload in queued_uploads(data_dir)
        for index, (y, x, h, w) in enumerate(upload_grid(upload))
    ]
    assert_rows_equal(uploads.cut_tiles_ragged(spark, data_dir), expected)


def test_processes_upload_with_high_compression_ratio(spark, tmp_path):
    """Every strip in this TIFF points to the same few compressed bytes."""
    strip = np.full((24, 2400, 1), 7, np.uint8)
    tags = {
        tag: list(values)
        for tag, _, values in tiff.read_fields(tiff_file(strip, deflate=True))
    }
    shared_strip_tags = {
        257: ("I", [2400]),
        273: ("I", tags[273] * 100),
        279: ("I", tags[279] * 100),
    }
    content = tiff_file(strip, deflate=True, extra=shared_strip_tags)
    assert 2400 * 2400 > 2000 * len(content)
    data_dir = write_tables(tmp_path, uploads=[(job(1), at(), "a.tif", None, content)])
    outcome = uploads.process_uploads(spark, data_dir).first()
    assert (outcome.tiles_count, outcome.sha256) == (
        25,
        plain.sha256(np.full((2400, 2400, 3), 7, np.uint8)),
    )


def assert_job_files(data_dir, root):
    files = stored_files(root)
    digests = {row["job_id"]: row["sha256"] for row in processed(data_dir)}
    for upload in filter(upload_grid, queued_uploads(data_dir)):
        job_dir, tile_bounds = f"/data/processed/{upload['job_id']}", upload_grid(
            upload
        )
        result = decode_rgb(files.pop(f"{job_dir}/result_enhanced.png").read_bytes())
        assert plain.sha256(result) == digests[upload["job_id"]]
        shapes = dict.fromkeys(("original_shape", "output_shape"), list(result.shape))
        expected_metadata = select_fields(upload, "job_id", "filename") | shapes
        expected_metadata.update(
            tiles_count=len(tile_bounds), config=select_fields(upload, *SETTING_COLUMNS)
        )
        assert (
            json.loads(files.pop(f"{job_dir}/metadata.json").read_bytes())
            == expected_metadata
        )
        for index, (y, x, h, w) in enumerate(tile_bounds):
            original, enhanced = (
                decode_rgb(
                    files.pop(
                        f"{job_dir}/tiles/tile_{index:03d}_{stage}.png"
                    ).read_bytes()
                )
                for stage in ("original", "enhanced")
            )
            assert (original == upload["image"][y : y + h, x : x + w]).all()
            assert (
                enhanced
                == (plain.enhance(original) if upload["use_mock"] else original)
            ).all()
    assert not files


@pytest.mark.on_samples
def test_jobs_write_tiles_result_and_metadata(spark, data_dir, root, workspace):
    assert_rows_equal(
        uploads.process_uploads(spark, data_dir, root), processed(data_dir)
    )
    assert_rows_equal(workspace.table("job_outcomes").read(), processed(data_dir))
    assert_job_files(data_dir, root)


def test_distributed_processing_produces_same_output(spark, awkward_dir, root):
    settings = replace(DEFAULT_SETTINGS, task_pixels=0)
    assert_rows_equal(
        uploads.process_uploads(spark, awkward_dir, root, settings),
        processed(awkward_dir),
    )
    assert_job_files(awkward_dir, root)


def test_tile_storage_error_fails_only_affected_job(spark, tmp_path, root, workspace):
    workspace.store.write(
        f"/data/processed/{job(1)}/tiles", [b"a file where the folder should be"]
    )
    data_dir = write_tables(
        tmp_path,
        uploads=[
            (job(n), at(), "a.png", None, png_file(make_test_image(9, 9)))
            for n in (1, 2)
        ],
    )
    outcomes = collect_rows(uploads.process_uploads(spark, data_dir, root))
    assert {row["job_id"]: row["error"] for row in outcomes} == {
        job(1): "storage",
        job(2): None,
    }
