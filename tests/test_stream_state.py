"""Tests for timers, state expiry, and per-batch cost that is independent of history size."""

import subprocess
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.awkward_tables import tile
from tests.support.picture_files import png_file, make_test_image
from tests.support.plain_mosaics import block_rows, current_tiles
from tests.support.tables import (
    assert_rows_equal,
    at,
    collect_rows,
    history_unreadable,
    run_sql,
    stored_files,
    write_tables,
)
from tileloom.cli import main
from tileloom.operators.mosaics import BLOCK_SUMMARY_COLUMNS
from tileloom.sources.tables import stream_table
from tileloom.streaming import final_tables_sql, jobs, mosaics, pictures
from tileloom.streaming.runner import Schedule, await_termination
from tileloom.streaming.timeouts import RunEvent, compact_run_events, evaluate_timeouts

SINGLE_PARTITION_SCHEDULE = Schedule(state_partitions=1)


def make_event(event_id, job_id, state, result=None, **time_offset):
    return event_id, job_id, at(**time_offset), at(), state, None, result


def get_state_metrics(query, metric):
    """Wait for the query to terminate and return a state metric per batch, summed across operators."""
    await_termination(query)
    return [
        sum(operator[metric] for operator in batch["stateOperators"])
        for batch in query.recentProgress
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.booleans()), max_size=14),
    st.integers(0, 9),
    st.randoms(),
)
def test_event_compaction_preserves_alerts_in_any_arrival_order(events, timeout, rng):
    run_events = [
        RunEvent(ts, event_id, is_start)
        for event_id, (ts, is_start) in enumerate(events)
    ]
    compacted, expected = [], {}
    for event in rng.sample(2 * run_events, 2 * len(run_events)):
        compacted = compact_run_events([*compacted, event], timeout)
    for start in (event for event in run_events if event.starts):
        end_times = [
            event.ts for event in run_events if not event.starts and event > start
        ]
        if min(end_times, default=40) - start.ts > timeout:
            expected[start] = not end_times
    assert evaluate_timeouts(compacted, timeout, 40)[0] == expected


def test_repeated_restarts_compact_to_two_events_per_period():
    run_events = [RunEvent(i, i, i % 2 == 0) for i in range(100_000)]
    assert len(compact_run_events(run_events, 9999)) == 20


def test_timer_fires_one_microsecond_after_deadline(spark, root, workspace, deliver):
    def get_alerts_after(*rows):
        await_termination(
            jobs.serve_timeout_alerts(
                deliver("job_events", list(rows)),
                workspace,
                schedule=SINGLE_PARTITION_SCHEDULE,
            )
        )
        return {
            row["job_id"]: row["still_open"]
            for row in collect_rows(workspace.table("timeout_alerts").read())
        }

    def get_jobs_with_timers():
        state_reader = spark.read.format("statestore").option(
            "readRegisteredTimers", True
        )
        return sorted(
            row["key"]["job_id"]
            for row in collect_rows(
                state_reader.load(f"{root}/checkpoints/timeout_alerts")
            )
        )

    def get_overdue_flags():
        with history_unreadable(root):
            return {
                row["job_id"]: row["overdue"]
                for row in collect_rows(jobs.open_runs(workspace))
            }

    start_events = [
        make_event(event_id, job_id, "STARTED", microseconds=300)
        for event_id, job_id in enumerate("abc")
    ]
    assert (
        get_alerts_after(
            *start_events, make_event(3, "clock", "PENDING", hours=2, microseconds=300)
        )
        == {}
    )
    assert get_jobs_with_timers() == [
        "a",
        "b",
        "c",
    ] and get_overdue_flags() == dict.fromkeys("abc", False)
    assert get_alerts_after(
        make_event(4, "clock", "PENDING", hours=2, microseconds=301)
    ) == dict.fromkeys("abc", True)
    assert get_jobs_with_timers() == [] and get_overdue_flags() == dict.fromkeys(
        "abc", True
    )
    end_events = make_event(5, "a", "RETRY", hours=2, microseconds=300), make_event(
        6, "b", "SUCCESS", hours=2, microseconds=301
    )
    late_events = [*end_events, start_events[0], make_event(7, "d", "STARTED", days=-9)]
    assert get_alerts_after(*late_events) == {"b": False, "c": True, "d": True}
    assert get_overdue_flags() == {"c": True, "d": True}
    assert main(["running", "--output-root", root], spark) == 0


def test_stateful_service_runs_from_uninstalled_checkout(awkward_dir, tmp_path):
    script = f"""import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from tileloom.cli import main
main(["run", "live_results_stream", "--master", "local[1]", "--data-dir", {awkward_dir!r}])"""
    assert b"just in time" in subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, timeout=600
    )


def test_results_expire_from_state_and_disk_during_long_replay(
    spark, tmp_path, root, workspace, deliver
):
    """50 jobs finish every 30 minutes. Each batch also contains expired events and late events that are still valid."""
    all_rows = []
    for step in range(10):
        rows = [
            make_event(
                100 * step + n,
                f"{step}-{n}",
                "SUCCESS",
                f"text {step}",
                minutes=30 * step,
            )
            for n in range(50)
        ]
        rows.append(
            make_event(
                100 * step + 50,
                "0-0",
                "FAILURE",
                "long expired",
                minutes=30 * step - 60,
            )
        )
        rows.append(
            make_event(
                100 * step + 51,
                f"late {step}",
                "REVOKED",
                minutes=30 * step - 60,
                microseconds=1,
            )
        )
        rows.append(
            make_event(
                100 * step + 52, f"{step - 1}-1", "STARTED", minutes=30 * step - 20
            )
        )
        rows.append(
            make_event(
                100 * step + 53, f"{step - 1}-2", "STARTED", minutes=30 * step - 40
            )
        )
        all_rows += rows
        deliver("job_events", rows)
    events = stream_table(
        spark, str(tmp_path / "inbox" / "job_events"), "job_events", files_per_batch=1
    )
    state_sizes = get_state_metrics(
        jobs.serve_live_results(events, workspace, schedule=SINGLE_PARTITION_SCHEDULE),
        "numRowsTotal",
    )

    expected = run_sql(
        write_tables(tmp_path / "whole", job_events=all_rows),
        final_tables_sql.LIVE_RESULTS_STREAM,
    )
    assert_rows_equal(workspace.table("live_results").read(), expected)
    assert (
        len(state_sizes) == 11
        and len(set(state_sizes[3:10])) == 1
        and state_sizes[-1] < state_sizes[9] < 160
    )
    on_disk_df = spark.read.parquet(f"{root}/tables/live_results/commit=*")
    assert {row["result"] for row in collect_rows(on_disk_df)} <= {
        None,
        "text 7",
        "text 8",
        "text 9",
    }


@pytest.mark.parametrize("service", ["timeout_alerts", "turnarounds"])
def test_state_updates_per_batch_are_independent_of_history_size(
    tmp_path, root, workspace, deliver, service
):
    tables = {"job_events": [], "uploads": []}

    def run_batch(start, count):
        job_numbers = range(start, start + count)
        events = [make_event(2 * n, f"job{n}", "STARTED") for n in job_numbers]
        events += [
            make_event(2 * n + 1, f"job{n - 50}", "SUCCESS", hours=n % 4)
            for n in job_numbers
        ]
        uploads = [(f"job{n}", at(), "a.png", None, b"") for n in job_numbers]
        tables.update(
            job_events=tables["job_events"] + events,
            uploads=tables["uploads"] + uploads,
        )
        streams = deliver("uploads", uploads), deliver("job_events", events)
        with history_unreadable(root):
            if service == "turnarounds":
                query = jobs.serve_turnarounds(
                    *streams, workspace, SINGLE_PARTITION_SCHEDULE
                )
            else:
                query = jobs.serve_timeout_alerts(
                    streams[1], workspace, schedule=SINGLE_PARTITION_SCHEDULE
                )
            return sum(get_state_metrics(query, "numRowsUpdated"))

    _ = run_batch(0, 100)
    early_updates = run_batch(100, 100)
    _ = run_batch(200, 800)
    late_updates = run_batch(1000, 100)
    assert 0 < early_updates == late_updates
    sql = (
        final_tables_sql.UPLOAD_TURNAROUND_STREAM
        if service == "turnarounds"
        else final_tables_sql.JOB_TIMEOUT_STREAM
    )
    assert_rows_equal(
        workspace.table(service).read(),
        run_sql(write_tables(tmp_path / "whole", **tables), sql),
    )


def test_deduplicates_uploads_without_reading_history(root, workspace, deliver):
    first, second = (
        (job_id, at(), "a.png", None, png_file(make_test_image(8, 8)))
        for job_id in ("first", "second")
    )
    await_termination(
        pictures.serve_uploads(
            deliver("uploads", [first]), workspace, schedule=SINGLE_PARTITION_SCHEDULE
        )
    )
    mtimes = {path: path.stat().st_mtime_ns for path in stored_files(root).values()}
    with history_unreadable(root):
        await_termination(
            pictures.serve_uploads(
                deliver("uploads", [first, second, second]), workspace
            )
        )
    assert sorted(
        row["job_id"] for row in collect_rows(workspace.table("upload_outcomes").read())
    ) == ["first", "second"]
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_tracks_latest_image_without_reading_history(root, workspace, deliver):
    def make_file_row(file_id, image_id, microseconds):
        return (
            file_id,
            image_id,
            "/a.png",
            at(microseconds=microseconds),
            png_file(make_test_image(64, 64, file_id)),
        )

    await_termination(
        pictures.serve_latest_pictures(
            deliver(
                "image_files", [make_file_row(1, "a", 5), make_file_row(2, "b", 5)]
            ),
            workspace,
        )
    )
    with history_unreadable(root):
        new_files = deliver(
            "image_files",
            [
                make_file_row(3, "a", 4),
                make_file_row(0, "a", 5),
                make_file_row(4, "b", 5),
            ],
        )
        await_termination(pictures.serve_latest_pictures(new_files, workspace))
    latest_df = pictures.latest_pictures(workspace).select(
        "image_id", "files", "file_id"
    )
    assert sorted(map(tuple, latest_df.collect())) == [("a", 3, 1), ("b", 2, 4)]


def test_tile_batch_reads_pixels_of_affected_blocks_only(
    tmp_path, root, workspace, deliver
):
    def make_spaced_tiles(start, count, offset=0, attempt=1):
        indices = range(start, start + count)
        return [
            tile(
                1,
                2 * n + offset,
                n // 40 * 512,
                n % 40 * 512 + offset,
                make_test_image(6, 6, n),
                attempt,
            )
            for n in indices
        ]

    def run_batch(tiles):
        query = mosaics.serve_mosaics(
            deliver("tiles", tiles), workspace, schedule=SINGLE_PARTITION_SCHEDULE
        )
        return sum(get_state_metrics(query, "numRowsUpdated"))

    distant = make_spaced_tiles(100, 1000)
    near = make_spaced_tiles(0, 100)
    overlapping = make_spaced_tiles(0, 100, offset=1)
    run_batch(distant)
    with history_unreadable(root, "tile_pixels/*/*"):
        run_batch(near)
        with history_unreadable(root):
            # State is updated for the 100 blocks and for the four groups of 64 that contain their tiles.
            assert run_batch(overlapping) == 100 + 4
    expected = block_rows(
        current_tiles(
            write_tables(tmp_path / "whole", tiles=[distant[-1], *near, *overlapping])
        )
    )
    blocks = (
        mosaics.merged_blocks(workspace)
        .filter("block_y < 4 AND block_x < 38")
        .select(*BLOCK_SUMMARY_COLUMNS)
    )
    assert_rows_equal(
        blocks, [row for row in expected if row["block_y"] < 4 and row["block_x"] < 38]
    )
