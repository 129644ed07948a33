"""Tests for the run counters collected during writes."""

import pytest
from pyspark import TaskContext

from tests.support import plain_scenes
from tests.support.plain_files import checked_files, latest_daily_files
from tests.support.tables import assert_rows_equal
from tileloom.operators.counters import Counters
from tileloom.plans.tracing import report_run_counters


def report(job, examined, rejected, shapes, num_tiles):
    counts = {
        "examined": examined,
        "rejected": rejected,
        "skipped": examined - rejected - len(shapes),
    }
    return {
        "job": job,
        **counts,
        "processed": len(shapes),
        "pixels": sum(h * w for h, w, _ in shapes),
        "tiles": num_tiles,
    }


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_run_counters_match_exact_counts(spark, request, root, workspace, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    files = checked_files(data_dir)
    latest_files = latest_daily_files(data_dir)
    scenes = plain_scenes.candidates(data_dir)
    num_rejected_files = sum(file["image"] is None for file in files)
    num_tiles = sum(file["num_tiles"] for file in latest_files)
    num_rejected_scenes = sum(
        scene["outcome"] not in ("ready", "rendered") for scene in scenes
    )
    rendered_shapes = [
        scene["grey"].shape for scene in plain_scenes.selected_scenes(data_dir)
    ]
    expected = [
        report(
            "enhance_images",
            len(files),
            num_rejected_files,
            [file["image"].shape for file in latest_files],
            num_tiles,
        ),
        report("harvest_scenes", len(scenes), num_rejected_scenes, rendered_shapes, 0),
    ]
    assert_rows_equal(report_run_counters(spark, data_dir, root), expected)
    metrics = workspace.table("enhance_report").read().first()
    assert metrics["tiles_per_second"] * metrics["inference_seconds"] == pytest.approx(
        num_tiles
    )


def test_task_retries_do_not_double_count_rows(spark, workspace):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the disk")

    counters = Counters()
    df = counters.watch(
        spark.range(0, 1000, 1, 3),
        rows="count(*)",
        total="sum(id)",
        none="sum(if(id < 0, 1, NULL))",
    )
    assert (
        workspace.publish(
            "even", df.filter("id % 2 = 0").mapInArrow(fail_first_attempt, "id long")
        ).count()
        == 500
    )
    assert counters.totals() == {"rows": 1000, "total": 499_500, "none": 0}
