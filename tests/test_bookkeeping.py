"""Tests for the stored output and idempotency of the access log, run record and queue event jobs."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, parse_json

from tests.support import awkward_tables
from tests.support.tables import (
    assert_rows_equal,
    at,
    collect_rows,
    rows_of,
    run_sql,
    write_tables,
)
from tileloom.functions.json import json_timestamp
from tileloom.operators.records import parse_records
from tileloom.plans import access, jobs, records
from tileloom.plans.access_sql import WRITE_ACCESS_LOG
from tileloom.plans.records_sql import MERGE_RUN_RECORDS
from tileloom.sources.tables import read_table
from tileloom.streaming.final_tables_sql import LIVE_RESULTS_STREAM


def test_incremental_log_flush_does_not_drop_or_duplicate_entries(
    spark, awkward_dir, tmp_path, root
):
    initial_entries = [
        entry
        for entry in awkward_tables.access_log()
        if entry[-1] < at(days=1, minutes=5)
    ]
    access.write_access_log(
        spark, write_tables(tmp_path, access_log=initial_entries), root
    )
    for _ in range(2):
        assert_rows_equal(
            access.write_access_log(spark, awkward_dir, root),
            run_sql(awkward_dir, WRITE_ACCESS_LOG),
        )

    actual = []
    for path in Path(root).glob("tables/access_log/*/log_date=*/*.json"):
        actual += [
            {**json.loads(line), "folder": path.parent.name}
            for line in path.read_bytes().splitlines()
        ]
    expected = [
        {
            "timestamp": entry["ts"].isoformat(timespec="microseconds"),
            **{
                key: entry[key]
                for key in (
                    "operation",
                    "path",
                    "size_bytes",
                    "duration_ms",
                    "success",
                    "error",
                )
            },
            "user": entry["user_name"] or "unknown",
            "folder": f"log_date={entry['ts'].date()}",
        }
        for entry in {
            tuple(row.values()): row for row in rows_of(awkward_dir, "access_log")
        }.values()
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.on_samples
def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir):
    durations_by_group = defaultdict(list)
    for entry in rows_of(data_dir, "access_log"):
        if entry["duration_ms"] is not None:
            durations_by_group[entry["operation"], entry["success"]].append(
                entry["duration_ms"]
            )
    for row in collect_rows(access.access_latency_quantiles(spark, data_dir)):
        durations = sorted(durations_by_group.pop((row["operation"], row["success"])))
        assert (row["calls"], row["max_ms"]) == (len(durations), durations[-1])
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            ranks = range(
                bisect_left(durations, row[column]) + 1,
                bisect_right(durations, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(durations)) for rank in ranks)
                <= 0.001 * len(durations) + 1
            )
    assert not durations_by_group


def test_expiry_retains_only_unexpired_results(spark, awkward_dir, root, workspace):
    jobs.expire_job_results(spark, awkward_dir, root)
    table = workspace.table("job_results")
    unexpired = run_sql(awkward_dir, LIVE_RESULTS_STREAM)
    assert (
        len(unexpired) == 2
        and len(list(Path(root).glob("tables/job_results/commit=*"))) == 1
    )
    assert_rows_equal(table.read(), unexpired)
    jobs.expire_job_results(spark, awkward_dir, root)
    assert_rows_equal(table.read(), unexpired)
    assert table.version == 3


def test_load_partitions_by_date_and_quarantines_invalid_records_with_body(
    spark, awkward_dir, root, workspace
):
    statuses = dict(
        records.load_run_records(spark, awkward_dir, root)
        .select("record_id", "status")
        .collect()
    )
    bodies = {
        row["record_id"]: row["body"] for row in rows_of(awkward_dir, "run_records")
    }
    invalid = [
        {"record_id": key, "body": bodies[key], "reason": status}
        for key, status in statuses.items()
        if status != "ok"
    ]
    assert_rows_equal(
        workspace.table("bad_run_records").read().drop("received_at"), invalid
    )
    assert workspace.table("run_records").read().count() == len(statuses) - len(invalid)
    assert [
        path.name for path in Path(root).glob("tables/run_records/*/run_date=*")
    ] == ["run_date=2025-09-10"]


def test_merge_result_is_independent_of_batching(spark, awkward_dir, workspace):
    valid_df = parse_records(read_table(spark, awkward_dir, "run_records")).filter(
        "status = 'ok'"
    )
    for batch_filter in ("record_id >= 2", "record_id < 5", "record_id < 5"):
        merged_table = records.merge_records(valid_df.filter(batch_filter), workspace)
    assert_rows_equal(merged_table.read(), run_sql(awkward_dir, MERGE_RUN_RECORDS))


@pytest.mark.parametrize(
    "text",
    [
        "2025-09-10T10:20:30Z",
        "2025-09-10T10:20:30.5+03:00",
        "2025-09-10T10:20:30.1234567-09:30",
        "2025-09-10 10:20:30,25+0545",
        "2025-09-10T10:20-02",
        "20250910T102030Z",
    ],
)
def test_json_timestamp_parses_iso_8601_variants(spark, text):
    df = spark.range(1).select(parse_json(lit(json.dumps(text))).alias("value"))
    assert collect_rows(df.select(json_timestamp("value").alias("at"))) == [
        {"at": datetime.fromisoformat(text)}
    ]
