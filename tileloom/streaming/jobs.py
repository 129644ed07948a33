"""Streaming services that consume job queue events.

Events can arrive days late and are never dropped for lateness. Per-job state is kept in Spark's state store, so a
batch's cost depends on the jobs it contains, not the length of the history. Event time is the latest `ts` seen so far.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tileloom.functions.times import HOUR, micros_between, period_number, add_seconds
from tileloom.operators.events import FINAL_STATES, get_latest_events, with_user_status
from tileloom.operators.rows import first_row_per_key
from tileloom.settings import RESULT_RETENTION, RUN_TIME_LIMIT
from tileloom.sources.tables import read_table
from tileloom.streaming.retention import result_changes
from tileloom.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    replay,
    replay_in_order,
    start_stateful_query,
    start_upsert_sink,
)
from tileloom.streaming.timeouts import alert_changes, read_open_runs
from tileloom.workspace import Workspace

# Terminal events that occur more than this long after an upload are not matched to it.
TURNAROUND_LIMIT = 3 * HOUR


def job_status_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the events through `serve_job_status` and return the final status table."""
    workspace = Workspace(spark, output_root)
    tasks = read_table(spark, data_dir, "worker_tasks")
    replay(partial(serve_job_status, tasks=tasks), workspace, data_dir, "job_events")
    return workspace.table("job_status").read()


def serve_job_status(
    events: DataFrame,
    tasks: DataFrame,
    workspace: Workspace,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a live status table of all jobs. An older event that arrives late never overwrites a newer one."""

    def with_status(updates: DataFrame) -> DataFrame:
        jobs = with_user_status(updates, tasks)
        return jobs.selectExpr(
            "job_id", "event_id", "state", "ts AS state_at", "first_seen_at", "status"
        )

    return start_upsert_sink(
        get_latest_events(events),
        "job_status",
        ["job_id"],
        workspace,
        schedule,
        with_status,
    )


def job_timeout_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the events through `serve_timeout_alerts` and return the alerts that were not retracted."""
    workspace = Workspace(spark, output_root)
    replay_in_order(serve_timeout_alerts, workspace, data_dir, "job_events")
    return workspace.table("timeout_alerts").read()


def serve_timeout_alerts(
    events: DataFrame,
    workspace: Workspace,
    limit: int = RUN_TIME_LIMIT,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Alert on every run that exceeds the time limit, even if its job emits no further events.

    A timer raises the alert. An event showing that the run ended on time retracts it, however late it arrives.
    """
    return start_upsert_sink(
        alert_changes(events, limit),
        "timeout_alerts",
        ["event_id"],
        workspace,
        schedule,
    )


def open_runs_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the events through `serve_timeout_alerts` and return the runs that are still open at the end."""
    workspace = Workspace(spark, output_root)
    replay_in_order(serve_timeout_alerts, workspace, data_dir, "job_events")
    return workspace.publish("open_runs", open_runs(workspace))


def open_runs(workspace: Workspace, limit: int = RUN_TIME_LIMIT) -> DataFrame:
    """Return open runs and their deadlines from the `serve_timeout_alerts` state store, without reading any events.

    `limit` must match the value used by the service.
    """
    return read_open_runs(
        workspace.spark, workspace.checkpoint("timeout_alerts"), limit
    )


def live_results_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the events through `serve_live_results` and return the results that have not expired at the end."""
    workspace = Workspace(spark, output_root)
    replay_in_order(serve_live_results, workspace, data_dir, "job_events")
    return workspace.table("live_results").read()


def serve_live_results(
    events: DataFrame,
    workspace: Workspace,
    retention: int = RESULT_RETENTION,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the `live_results` table of jobs that ended within the retention period.

    Both the state and the table cover only that period. The table is overwritten rather than appended to, so
    expired result text is also purged from the files written by this run.
    """
    table = workspace.table("live_results")

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        rows = changes.withColumn("age", lit(0)).union(
            table.read_or_empty(changes).withColumn("age", lit(1))
        )
        table.replace(
            first_row_per_key(rows, ["job_id"], "age")
            .filter("state IS NOT NULL")
            .drop("age"),
            mark=batch_id,
        )

    changes = result_changes(events, retention)
    return start_stateful_query(
        changes, "live_results", apply_changes, workspace, schedule, one_pass=True
    )


def upload_turnaround_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay uploads and events through `serve_turnarounds` and return each upload's turnaround time."""
    workspace = Workspace(spark, output_root)
    replay(
        serve_turnarounds,
        workspace,
        data_dir,
        "uploads",
        "job_events",
        unread=("content", "result"),
    )
    return workspace.table("turnarounds").read()


def serve_turnarounds(
    uploads: DataFrame,
    events: DataFrame,
    workspace: Workspace,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join the two streams to find each upload's earliest terminal event. Either side may arrive first.

    State is keyed by job and by a time bucket of length `TURNAROUND_LIMIT`. Each terminal event is assigned to
    its own bucket and the previous one, so an upload's key receives all candidate matches, and a hot job's
    events are spread across many keys.
    """
    starts = uploads.select(
        "job_id",
        period_number("uploaded_at", TURNAROUND_LIMIT).alias("period"),
        "uploaded_at",
    )
    period = period_number("ts", TURNAROUND_LIMIT)
    terminal_events = events.filter(col("state").isin(*FINAL_STATES)).select(
        "job_id",
        explode(array(period - 1, period)).alias("period"),
        struct("ts", "event_id", "state").alias("ending"),
    )
    deadline = add_seconds("uploaded_at", TURNAROUND_LIMIT)
    matching_events = F.filter(
        "endings", lambda event: event["ts"].between(col("uploaded_at"), deadline)
    )
    turnarounds = (
        starts.unionByName(terminal_events, allowMissingColumns=True)
        .groupBy("job_id", "period")
        .agg(
            F.min("uploaded_at").alias("uploaded_at"),
            collect_set("ending").alias("endings"),
        )
        .filter("uploaded_at IS NOT NULL")
        .withColumn("ending", array_min(matching_events))
        .selectExpr(
            "job_id",
            "uploaded_at",
            "ending.state AS end_state",
            "ending.ts AS ended_at",
        )
        .withColumn("seconds", micros_between("uploaded_at", "ended_at") / 1_000_000)
    )
    return start_upsert_sink(
        turnarounds, "turnarounds", ["job_id"], workspace, schedule
    )
