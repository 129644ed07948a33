"""Tests for the CLI and settings files."""

import json
from pathlib import Path

import pytest

from tests.support.picture_files import png_file, make_test_image
from tests.support.tables import at, stored_files, write_rows
from tileloom.cli import main
from tileloom.settings import ModelSettings, Settings, StoreLayout
from tileloom.workspace import Workspace


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "coast.png").write_bytes(png_file(make_test_image(100, 150)))
    return tmp_path / "in"


def test_dry_run_sets_exit_code_and_writes_nothing(spark, folder, root):
    dry_run_args = ["enhance", "--dry-run", "--output-root", root]
    assert main([*dry_run_args, "--folder", str(folder)], spark) == 0
    (folder / "tiny.png").write_bytes(png_file(make_test_image(10, 10)))
    assert main([*dry_run_args, "--folder", str(folder)], spark) == 1
    assert main([*dry_run_args, "--image", str(folder / "absent.png")], spark) == 1
    assert not Path(root).exists()


@pytest.mark.parametrize(
    "name, content",
    [("empty.png", b""), ("_bad.png", b"junk"), (".deep/50% é.png", b"junk")],
)
def test_dry_run_fails_on_empty_or_corrupt_hidden_files(spark, folder, name, content):
    (folder / name).parent.mkdir(exist_ok=True)
    (folder / name).write_bytes(content)
    assert main(["enhance", "--dry-run", "--folder", str(folder)], spark) == 1


def test_enhance_single_image_with_custom_id_and_settings(
    spark, folder, tmp_path, root, capsys
):
    (tmp_path / "settings.json").write_text(
        '{"tile_size": 64, "overlap": 8, "layout": {"metadata_dir": "/records"}}'
    )
    image_args = ["--image", str(folder / "coast.png"), "--image-id", "bay_1"]
    assert (
        main(
            [
                "enhance",
                *image_args,
                "--output-root",
                root,
                "--settings",
                str(tmp_path / "settings.json"),
            ],
            spark,
        )
        == 0
    )
    assert "enhanced 1 pictures in 6 tiles" in capsys.readouterr().out
    assert (
        json.loads(next(Path(root).glob("records/*/bay_1.json")).read_text())[
            "tile_size"
        ]
        == 64
    )


def test_duplicate_image_ids_are_reported(spark, folder, root, capsys):
    (folder / "coast.tif").write_bytes(png_file(make_test_image(64, 64)))
    assert main(["enhance", "--folder", str(folder), "--output-root", root], spark) == 0
    assert "passed over 1 files" in capsys.readouterr().out


def test_watch_processes_only_new_files(spark, folder, root, workspace):
    (folder / "empty.png").touch()
    watch_args = ["watch", "--folder", str(folder), "--output-root", root]
    assert main(watch_args, spark) == 0
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in stored_files(root).values()
    }
    for name in ("field.png", "_hidden.png"):
        (folder / name).write_bytes(png_file(make_test_image(64, 64)))
    assert main(watch_args, spark) == 0
    assert len(stored_files(root)) == 3 * len(initial_mtimes) == 9
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes
    assert [
        row.image_id for row in workspace.table("quarantined_files").read().collect()
    ] == ["empty"]


def test_ingest(spark, folder, root, workspace):
    assert main(["ingest", "--folder", str(folder), "--output-root", root], spark) == 0
    raster = workspace.table("rasters").read().first()
    assert (raster["image_id"], raster["pixels"]) == (
        "coast",
        make_test_image(100, 150).tobytes(),
    )


def test_duplicate_upload_creates_one_job(spark, folder, root, workspace):
    upload_args = [
        "upload",
        "--image",
        str(folder / "coast.png"),
        "--output-root",
        root,
        "--params",
    ]
    for _ in range(2):
        assert (
            main(
                [*upload_args, '{"tile_size": 128, "overlap": 0, "use_mock": true}'],
                spark,
            )
            == 0
        )
    assert workspace.table("job_queue").read().count() == 1
    assert len(list(Path(root).glob("data/processed/*/tiles/tile_00[01]_*.png"))) == 4


def test_harvest_reports_scene_counts(spark, awkward_dir, root, capsys):
    request_args = [
        "--start",
        "2025-09-10",
        "--end",
        "2025-09-12",
        "--areas",
        "box",
        "Øy",
        "--max-scenes",
        "1",
    ]
    assert (
        main(
            [
                "harvest",
                "--data-dir",
                awkward_dir,
                "--output-root",
                root,
                *request_args,
            ],
            spark,
        )
        == 0
    )
    assert "examined 3 scenes, found 2 ready, rendered 1" in capsys.readouterr().out


def test_serve_daily_summaries_and_report_date_range(spark, tmp_path, root, capsys):
    calls = [
        (f"/{day % 2}", at(days=day), "read", 1, 2.5, day != 2, None, None, at())
        for day in range(5)
    ]
    write_rows(tmp_path / "log" / "first.parquet", "access_log", calls)
    assert (
        main(
            [
                "serve",
                "daily_summaries",
                "--folder",
                str(tmp_path / "log"),
                "--output-root",
                root,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "report",
                "--start",
                "2025-09-11",
                "--end",
                "2025-09-13",
                "--output-root",
                root,
            ],
            spark,
        )
        == 0
    )
    assert "|2025-09-13|3|read|3|1|2|3|2.5|" in capsys.readouterr().out.replace(" ", "")


def test_list_jobs_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "recent_jobs" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "recent_jobs",
                "--data-dir",
                awkward_dir,
                "--save-as",
                str(tmp_path / "result"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_settings_from_yaml(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "s.yaml").write_text(
        "formats: [.PNG, bmp]\nmodel: {name: stencil}\nlayout: {jobs_dir: /jobs}\n"
    )
    expected = Settings(
        formats=("png", "bmp"),
        model=ModelSettings("stencil"),
        layout=StoreLayout(jobs_dir="/jobs"),
    )
    assert Settings.from_file(str(tmp_path / "s.yaml")) == expected


@pytest.mark.parametrize(
    "values",
    [{"overlap": 512}, {"overlap": -1}, {"blending": "feather"}, {"edge": "padded"}],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings(**values)


def test_superseded_commits_are_listed_but_not_deleted(spark, root, capsys):
    def list_superseded():
        assert main(["superseded", "results", "--output-root", root], spark) == 0
        return capsys.readouterr().out.splitlines()

    assert list_superseded() == []
    for write_mode in ("replace", "append", "replace", "append"):
        getattr(Workspace(spark, root).table("results"), write_mode)(spark.range(1))
    commit_dirs = sorted(Path(root).glob("tables/results/commit=*"))
    assert list_superseded() == [f"file:{path}" for path in commit_dirs[:2]] and all(
        map(Path.exists, commit_dirs)
    )
