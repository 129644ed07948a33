"""Tests for sketch-based date range reports against exact counts and ranks."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from tests.support.tables import (
    assert_rows_equal,
    at,
    collect_rows,
    select_fields,
    rows_of,
    run_sql,
    write_tables,
)
from tileloom.operators.summaries import build_range_report
from tileloom.plans.access_sql import EXACT_RANGE_REPORT
from tileloom.streaming.access import access_range_report


def check_report_errors(report, entries, date_ranges):
    """Assert the exact columns and return the maximum relative path count and p95 rank errors, ignoring an error of one."""
    actual = {
        (row["last_date"], row["span_days"], row["operation"]): row
        for row in collect_rows(report)
    }
    groups, max_path_error, max_rank_error = {}, 0, 0
    for last, span in date_ranges:
        for entry in (
            entry
            for entry in entries
            if last - timedelta(span) < entry["ts"].date() <= last
        ):
            groups.setdefault((last, span, entry["operation"]), []).append(entry)
    assert actual.keys() == groups.keys()
    for key, calls in groups.items():
        row, path_count = actual[key], len({call["path"] for call in calls})
        durations = sorted(
            call["duration_ms"] for call in calls if call["duration_ms"] is not None
        )
        failures = sum(not call["success"] for call in calls)
        assert (row["calls"], row["failures"], row["timed_calls"]) == (
            len(calls),
            failures,
            len(durations),
        )
        assert row["p95_ms"] in (durations or [None])
        max_path_error = max(
            max_path_error, (abs(row["paths"] - path_count) - 1) / path_count
        )
        if durations:
            first, last = bisect_left(durations, row["p95_ms"]) + 1, bisect_right(
                durations, row["p95_ms"]
            )
            target_rank = 0.95 * len(durations)
            max_rank_error = max(
                max_rank_error,
                (max(first - target_rank, target_rank - last) - 1) / len(durations),
            )
    return max_path_error, max_rank_error


def default_date_ranges(entries):
    return [
        (day, span)
        for day in {entry["ts"].date() for entry in entries}
        for span in (1, 7, 30)
    ]


@pytest.mark.on_samples
def test_report_is_within_error_bounds(spark, data_dir):
    entries = rows_of(data_dir, "access_log")
    report = access_range_report(spark, data_dir)
    path_error, rank_error = check_report_errors(
        report, entries, default_date_ranges(entries)
    )
    assert path_error <= 0.05 and rank_error <= 0.01
    counts_df = report.drop("paths", "p95_ms")
    assert_rows_equal(
        counts_df,
        [
            select_fields(row, *counts_df.columns)
            for row in run_sql(data_dir, EXACT_RANGE_REPORT)
        ],
    )


def test_daily_summaries_stay_compact_and_support_any_date_range(
    spark, tmp_path, root, workspace
):
    """Entries are flushed up to a month late, so every batch updates every day. Most paths recur on several days."""
    rng = np.random.default_rng(0)
    samples = zip(
        *(rng.integers(0, high, 150_000).tolist() for high in (90_000, 3, 30)),
        rng.lognormal(size=150_000),
    )
    rows = [
        (
            f"/{n}",
            at(days=day),
            "read",
            1,
            ms,
            n % 9 > 0,
            None,
            None,
            at(days=flush_day),
        )
        for n, day, flush_day, ms in samples
    ]
    rows.append(("", at(), "mkdir", None, None, True, None, None, at()))
    data_dir = write_tables(tmp_path, access_log=rows)
    entries = rows_of(data_dir, "access_log")
    report = access_range_report(spark, data_dir, root)
    path_error, rank_error = check_report_errors(
        report, entries, default_date_ranges(entries)
    )
    assert path_error < 0.025 and rank_error < 0.005
    assert {
        row["paths"] for row in collect_rows(report.filter("operation = 'mkdir'"))
    } == {1}

    initial_rows = collect_rows(workspace.table("daily_summaries").read())
    assert (
        len(initial_rows) == 4
        and max(
            len(row["path_sketch"] + row["duration_sketch"]) for row in initial_rows
        )
        < 45_000
    )
    access_range_report(spark, data_dir, root)
    summaries = workspace.table("daily_summaries").read()
    date_ranges = [(at(days=2).date(), 2), (at(days=400).date(), 399)]
    assert_rows_equal(summaries, initial_rows)
    custom_report = build_range_report(
        summaries, spark.createDataFrame(date_ranges, "last_date DATE, span_days INT")
    )
    assert all("daily_summaries" in path for path in custom_report.inputFiles())
    assert max(check_report_errors(custom_report, entries, date_ranges)) < 0.025
