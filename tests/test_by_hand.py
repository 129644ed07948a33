"""Edge-case tests for the bookkeeping jobs, using small synthetic inputs and hand-computed expected results."""

import hashlib
import json
from datetime import date

import numpy as np
import pytest

from tests.support.awkward_tables import job, tile
from tests.support.tables import assert_rows_equal, at, write_tables
from tileloom.operators.events import UPLOAD_TASK
from tileloom.plans import access, harvest, jobs, listings, mosaics, records, scenes
from tileloom.streaming import access as access_streams
from tileloom.streaming import jobs as job_streams

A, B, C, D = map(job, range(4))
DAY = date(2025, 9, 10)
NEXT_DAY = date(2025, 9, 11)


@pytest.fixture
def check(spark, tmp_path_factory):
    """Return a helper that runs a job on the given tables and compares the selected columns with the expected rows."""

    def assert_query_result(query, columns, expected, **tables):
        result_df = query(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
        ).select(columns.split())
        assert_rows_equal(
            result_df,
            [dict(zip(columns.split(), row, strict=True)) for row in expected],
        )

    return assert_query_result


def make_events(*rows):
    """Build events from (job, state, seconds[, worker[, result]]) tuples, with sequential IDs starting at 0."""
    padded = ((*row, None, None)[:5] for row in rows)
    return [
        (
            event_id,
            job_id,
            at(seconds=seconds),
            at(seconds=event_id),
            state,
            worker,
            result,
        )
        for event_id, (job_id, state, seconds, worker, result) in enumerate(padded)
    ]


def make_file_listing(sizes_by_path):
    return [(path, size, at()) for path, size in sizes_by_path.items()]


def record(
    record_id, image_id, processed_at="2025-09-10T08:00:00Z", received_day=0, **fields
):
    return (
        record_id,
        at(days=received_day),
        json.dumps({"image_id": image_id, "processed_at_utc": processed_at, **fields}),
    )


def make_store_call(
    path, seconds, operation="write", size=None, millis=None, success=True, delay=0
):
    return (
        path,
        at(seconds=seconds),
        operation,
        size,
        millis,
        success,
        None,
        None,
        at(seconds=seconds + delay),
    )


# A ends exactly at the timeout and B a microsecond later. C's end event ties with its start but has a lower ID.
RUN_EVENTS = make_events(
    (A, "STARTED", 0, "w1"),
    (A, "SUCCESS", 7200),
    (B, "STARTED", 0, "w1"),
    (B, "FAILURE", 7200.000001),
    (C, "RETRY", 100),
    (C, "STARTED", 100),
    (D, "STARTED", 3600, "w1"),
    (D, "PENDING", 10800),
)
TASKS = [
    ("t1", "a", "reserved", 0, UPLOAD_TASK, f"('{A}',)"),
    (A, "b", "active", 2, UPLOAD_TASK, f"('{A}', 'copy_of_{B}.png')"),
    (A, "b", "active", 2, UPLOAD_TASK, f"('{A}', 'copy_of_{B}.png')"),
    ("t3", "b", "active", 1, "another task", f"('{C}',)"),
    ("t4", "a", "reserved", 1, UPLOAD_TASK, "('old-17.png', 'old-1')"),
]


def test_overdue_runs(check):
    expected = [(2, "FAILURE", 7200.000001), (5, None, 10700.0)]
    check(
        jobs.overdue_jobs,
        "event_id end_state seconds",
        expected,
        job_events=RUN_EVENTS + RUN_EVENTS[:3],
    )


def test_timeout_alerts(check):
    expected = [(2, at(seconds=7200), False), (5, at(seconds=7300), True)]
    check(
        job_streams.job_timeout_stream,
        "event_id deadline still_open",
        expected,
        job_events=RUN_EVENTS + RUN_EVENTS[:3],
    )


def test_results_expire_at_exactly_one_hour(check):
    check(
        job_streams.live_results_stream,
        "job_id expires_at",
        [(B, at(seconds=10800.000001))],
        job_events=RUN_EVENTS,
    )


def test_turnaround_three_hour_window_is_inclusive(check):
    upload_offsets = {A: -3600, B: -3600, C: 0, D: 5}
    uploads = [
        (job_id, at(seconds=seconds), "a.png", None, b"")
        for job_id, seconds in upload_offsets.items()
    ]
    end_events = [
        (20, D, at(seconds=5), at(), "REVOKED", None, None),
        (21, D, at(seconds=5), at(), "SUCCESS", None, None),
    ]
    expected = [
        (A, "SUCCESS", 10800.0),
        (B, None, None),
        (C, None, None),
        (D, "REVOKED", 0.0),
    ]
    tables = {"uploads": uploads, "job_events": RUN_EVENTS + end_events}
    check(
        job_streams.upload_turnaround_stream,
        "job_id end_state seconds",
        expected,
        **tables,
    )


def test_worker_report(check):
    columns = "worker runs succeeded failed retried still_open busy_seconds median_seconds active_tasks reserved_tasks"
    expected = [
        ("w1", 3, 1, 1, 0, 1, 14400.000001, 7200.0000005, 0, 0),
        ("unknown", 1, 0, 0, 0, 1, 0.0, None, 0, 0),
        ("a", 0, 0, 0, 0, 0, 0.0, None, 0, 2),
        ("b", 0, 0, 0, 0, 0, 0.0, None, 2, 0),
    ]
    check(
        jobs.worker_report, columns, expected, job_events=RUN_EVENTS, worker_tasks=TASKS
    )


@pytest.mark.parametrize(
    "query", [jobs.job_status, job_streams.job_status_stream], ids=["batch", "stream"]
)
def test_job_status_breaks_ties_by_highest_event_id(check, query):
    pending = [(job_id, "PENDING", 0) for job_id in (B, C, "old-17", "old-18")]
    events = make_events(
        (A, "SUCCESS", 9),
        (A, "FAILURE", 9),
        (A, "STARTED", 8),
        (D, "success", 0),
        *pending,
    )
    expected = {
        A: "failed",
        B: "processing",
        C: "queued",
        D: "success",
        "old-17": "processing",
        "old-18": "queued",
    }
    check(
        query, "job_id status", expected.items(), job_events=events, worker_tasks=TASKS
    )


def test_task_matching_prefers_active_tasks(check):
    expected = [(A, "b", "active", True, 2), (B, "b", "active", False, 1)]
    columns = "job_id worker list_name own_task matches"
    check(
        jobs.match_worker_tasks,
        columns,
        expected,
        job_events=RUN_EVENTS,
        worker_tasks=TASKS,
    )


JOB_FILES = make_file_listing(
    {
        f"/data/processed/{A}/{name}": size
        for name, size in {
            "tiles/tile_999_original.png": 1,
            "tiles/tile_999_enhanced.png": 2,
            "tiles/tile_1000_enhanced.png": 0,
            "tiles/tile_007_mock.png": 4,
            "tiles/tile_0007_original.png": 5,
            "tiles/Z.tif": 6,
            "tiles/a.PNG": 7,
            "tiles/deeper/tile_001_original.png": 8,
            "result_enhanced.png": 9,
            "result.png": 10,
        }.items()
    }
)


def test_tile_names_sort_by_code_point(check):
    stems = "0007_original 007_mock 1000_enhanced 999_enhanced 999_original".split()
    expected = [(A, ["Z.tif", *(f"tile_{stem}.png" for stem in stems)], 6), (B, [], 0)]
    check(
        listings.list_job_tiles,
        "job_id tiles tile_files",
        expected,
        job_events=RUN_EVENTS[:3],
        stored_files=JOB_FILES,
    )


def test_results_overview(check):
    events = make_events(
        (A, "SUCCESS", 0, None, '{"status": "failed"}'),
        (B, "SUCCESS", 0, None, '{"st'),
        (C, "FAILURE", 0),
    )
    columns = "job_id reported_status result_file total_tiles original_tiles enhanced_tiles mock_tiles"
    expected = [(A, "failed", "result.png", 5, 2, 2, 1), (B, None, None, 0, 0, 0, 0)]
    check(
        listings.job_results_overview,
        columns,
        expected,
        job_events=events,
        stored_files=JOB_FILES,
    )


def test_tile_stage_pairs(check):
    expected = [
        (999, 1, 2, None, "both"),
        (1000, None, 0, None, "enhanced_only"),
        (7, None, None, 4, "mock_only"),
    ]
    columns = "tile_index original_bytes enhanced_bytes mock_bytes pairing"
    check(listings.tile_stage_pairs, columns, expected, stored_files=JOB_FILES)


def test_audit_stored_outputs(check):
    runs = [
        record(1, "a", "2025-09-10T23:30:00-01:00"),
        record(2, "b"),
        record(3, "c", local_fallback=True),
    ]
    file_sizes = {
        "/data/input/2025-09-11/a_original.tif": 1,
        "/data/output/2025-09-11/a_enhanced.png": 2,
        "/data/metadata/2025-09-11/a.json": 4,
        "/data/output/2025-09-10/b_enhanced.png": 0,
        "/data/input/2025-09-10/c_original.png": 8,
        "/data/metadata/2025-02-30/d.json": 16,
    }
    expected = [
        ("a", NEXT_DAY, True, 7, "complete"),
        ("b", DAY, False, 0, "damaged"),
        ("c", DAY, False, 8, "unreported"),
    ]
    columns = "image_id run_date has_enhanced stored_bytes verdict"
    check(
        listings.audit_stored_outputs,
        columns,
        expected,
        run_records=runs,
        stored_files=make_file_listing(file_sizes),
    )


def test_fallback_backlog(check):
    files = [
        ("/app/data/local_output/tied_enhanced.png", 5, at()),
        ("/data/output/2025-01-01/tied_enhanced.png", 1, at()),
        ("/app/data/local_output/newer_enhanced.png", 5, at(hours=24)),
        ("/data/output/2025-09-10/newer_enhanced.png", 1, at()),
        ("/data/output/2025-09-12/newer_enhanced.png", 0, at(days=2)),
        ("/app/data/local_output/empty_enhanced.png", 0, at()),
    ]
    expected = [
        ("tied", at(), "superseded", None),
        ("newer", at(), "copy", "/data/output/2025-09-11/newer_enhanced.png"),
        ("empty", None, "redo", None),
    ]
    check(
        listings.fallback_backlog,
        "image_id main_saved_at action target_path",
        expected,
        stored_files=files,
    )


def test_merge_keeps_latest_record_regardless_of_arrival_order(check):
    rows = [
        record(7, "a", model="tied, higher id"),
        record(5, "a", "2025-09-10T10:00:00+02:00", 30, model="tied"),
        record(9, "a", "2025-09-10T00:00:00Z", 60, model="older"),
        record(8, "a", "yesterday"),
    ]
    expected = [("a", 7, "tied, higher id", 3, at())]
    check(
        records.merge_run_records,
        "image_id record_id model runs first_processed_at",
        expected,
        run_records=rows * 2,
    )


TIMED_RECORDS = [
    record(
        1,
        "a",
        model="m",
        num_tiles=1,
        inference_time_sec=3,
        metrics={"psnr_db": 30, "ssim": 0.5},
    ),
    record(
        2,
        "b",
        model="m",
        num_tiles=2,
        inference_time_sec=4,
        metrics={"psnr_db": float("inf"), "ssim": 1},
    ),
    record(
        3,
        "c",
        model="m",
        num_tiles=3,
        inference_time_sec=8,
        metrics={"psnr_db": 40},
        local_fallback=True,
    ),
    record(4, "d", model="m", num_tiles=10),
    record(5, "e", num_tiles=4, inference_time_sec=2),
]


def test_daily_report(check):
    columns = "run_date model runs fallbacks unchanged tiles tiles_per_sec mean_psnr_db mean_ssim"
    expected = [
        (DAY, "m", 4, 1, 1, 16, 6 / 15, 35.0, 0.75),
        (DAY, "unknown", 1, 0, 0, 4, 2.0, None, None),
    ]
    check(
        records.daily_run_report,
        columns,
        expected,
        run_records=TIMED_RECORDS + TIMED_RECORDS[:1],
    )


def test_runtime_linear_regression(check):
    expected = [
        ("m", 3, 0.0, 2.5, 12.5 / 14, 2880.0),
        ("unknown", 1, None, None, None, None),
    ]
    columns = "model runs base_seconds seconds_per_tile r_squared tiles_at_limit"
    check(
        records.fit_runtime_model,
        columns,
        expected,
        run_records=TIMED_RECORDS + TIMED_RECORDS[:1],
    )


STORE_CALLS = [
    *[make_store_call("/a", 0, size=10, millis=1.0)] * 2,
    make_store_call("/A", 3599.999999, size=20, millis=4.0, success=False, delay=3600),
    make_store_call("/a", 3600, size=40, delay=3600.000001),
    make_store_call("/a", 86400, "read"),
]


def test_access_summary_deduplicates_entries(check):
    columns = "log_date operation calls failures failure_rate paths bytes_moved mean_ms max_ms"
    expected = [
        (DAY, "write", 3, 1, 1 / 3, 2, 50, 2.5, 4.0),
        (NEXT_DAY, "read", 1, 0, 0.0, 1, 0, None, None),
    ]
    check(access.access_summary, columns, expected, access_log=STORE_CALLS)


def test_running_totals_count_every_row(check):
    expected = [
        ("write", 4, 1, 60, 2.0, at(hours=1)),
        ("read", 1, 0, 0, None, at(days=1)),
    ]
    columns = "operation calls failures bytes_moved mean_ms last_ts"
    check(
        access_streams.access_totals_stream, columns, expected, access_log=STORE_CALLS
    )


def test_hourly_windows_exclude_events_over_one_hour_late(check):
    expected = [(at(), "write", 2, 1, 10, 4.0), (at(days=1), "read", 1, 0, 0, None)]
    columns = "window_start operation calls failures bytes_moved max_ms"
    check(
        access_streams.access_windows_stream, columns, expected, access_log=STORE_CALLS
    )


def test_outage_spans_midnight_and_five_minute_gaps(check):
    midnight = 86400
    failure_offsets = {
        "/lost": -61,
        "/saved": 180,
        "/tied": 181,
        "/half": 300,
        "/too late": 540,
    }
    log = [
        make_store_call(path, midnight + seconds, success=False)
        for path, seconds in failure_offsets.items()
    ]
    log += [
        make_store_call("/tied", midnight + 181),
        make_store_call("/saved", midnight + 301),
        log[0],
    ]
    expected = [(at(hours=23, minutes=58), at(days=1, minutes=4), 2, 4, 3, 2)]
    check(
        access.store_outages,
        "started_at ended_at bad_minutes calls failures lost_writes",
        expected,
        access_log=log,
    )


def test_hot_paths(check):
    log = [make_store_call("/hot", 0)] * 4 + [
        make_store_call(f"/{i}", 0) for i in range(1996)
    ]
    check(
        access.access_hot_paths,
        "path calls total_calls",
        [("/hot", 4, 2000)],
        access_log=log,
    )


def test_mosaic_coverage(check):
    pixels = np.zeros((4, 4, 3), np.uint8)
    tiles = [
        tile(1, 0, 252, 0, pixels),
        tile(1, 1, 254, 2, pixels),
        tile(2, 0, 9, 9, pixels),
    ]
    tiles += [tile(2, 0, 0, 0, pixels, attempt=2)] * 2
    columns = "mosaic_id tiles width height covered_pixels overlap_pixels uncovered_pixels max_depth complete"
    expected = [(1, 2, 6, 258, 28, 4, 1520, 2, False), (2, 1, 4, 4, 16, 0, 0, 1, True)]
    check(mosaics.mosaic_coverage, columns, expected, tiles=tiles)


def test_scene_calendar_includes_every_date_in_range(check):
    object_sizes = {
        "GRD/2025/9/8/EW/DH/first/manifest.safe": 1,
        "GRD/2025/9/8/EW/DH/second/data": 2,
        "GRD/2025/10/24/EW/DH/last/": 4,
        "GRD/2025/10/25/EW/DH/after/data": 8,
        "GRD/2025/09/9/EW/DH/padded/data": 16,
    }
    daily_totals = dict.fromkeys(
        map(
            date.fromordinal,
            range(date(2025, 9, 8).toordinal(), date(2025, 10, 25).toordinal()),
        )
    )
    daily_totals |= {date(2025, 9, 8): (2, 1, 3), date(2025, 10, 24): (1, 0, 4)}
    expected = [(day, *(totals or (0, 0, 0))) for day, totals in daily_totals.items()]
    rows = [(key, size, at(), None) for key, size in object_sizes.items()]
    check(
        scenes.scene_calendar,
        "acq_date scenes with_manifest total_bytes",
        expected,
        scene_objects=rows,
    )


def test_rendering_rounds_clips_and_fills(check):
    lines = [
        ("s", "HH", 0, [1, 2, 500]),
        ("s", "HH", 2, [999, None]),
        ("s", "HH", 3, None),
        ("s", "HV", 0, []),
    ]
    digest = hashlib.sha256(bytes([0, 1, 128, 0, 0, 0, 255, 0, 0, 0, 0, 0])).hexdigest()
    columns = "band height width grey_sum white_pixels sha256"
    check(
        harvest.render_bands,
        columns,
        [("HH", 4, 3, 384, 1, digest)],
        band_lines=lines * 2,
    )


def test_stretch_limits(check):
    lines = [("s", "HH", 0, [0, None, *range(20, 2001, 20)]), ("s", "HV", 0, [0])]
    expected = [("HH", 100, 50, 40, 1000, 1960)]
    check(
        harvest.band_stretch_limits,
        "band samples clipped p02 p50 p98",
        expected,
        band_lines=lines * 2,
    )
