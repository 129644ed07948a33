"""Job queue reports built from job events and worker task lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tileloom.functions.times import micros_between, add_seconds
from tileloom.operators.events import (
    FINAL_STATES,
    get_latest_events,
    latest_event_time,
    runs,
    extract_candidate_job_ids,
    with_user_status,
)
from tileloom.operators.ranks import exact_median
from tileloom.session import checkpoint
from tileloom.settings import RESULT_RETENTION, RUN_TIME_LIMIT
from tileloom.sinks.table import Table
from tileloom.sources.tables import read_table
from tileloom.workspace import Workspace

_MICROS_PER_SECOND = 1_000_000


def job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-facing status of every job, with its result or error message.

    The latest event maps to "completed", "failed", "processing" or "queued"; other states pass through unchanged.
    """
    events = read_table(spark, data_dir, "job_events")
    return with_user_status(
        get_latest_events(events, "result"), read_table(spark, data_dir, "worker_tasks")
    ).selectExpr(
        "job_id",
        "state",
        "ts AS state_at",
        "status",
        "if(state = 'SUCCESS', result, NULL) AS result",
        "if(state = 'FAILURE', result, NULL) AS error",
    )


def match_worker_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each job to a worker by searching task arguments, preferring active tasks over reserved ones.

    A job id matches anywhere in the arguments, even inside a file name. Returns the first match and the number of
    `matches`.
    """
    job_ids = checkpoint(
        read_table(spark, data_dir, "job_events").select("job_id").distinct()
    )
    first_match = expr(
        "min(struct(list_name != 'active', worker, slot, list_name, task_id)) AS task"
    )
    return (
        extract_candidate_job_ids(
            read_table(spark, data_dir, "worker_tasks").distinct(), job_ids
        )
        .groupBy("job_id")
        .agg(first_match, count("*").alias("matches"))
        .join(job_ids, "job_id", "left_semi")
        .withColumn("own_task", expr("task.task_id = job_id"))
        .select(
            "job_id",
            "task.task_id",
            "task.worker",
            "task.list_name",
            "own_task",
            "matches",
        )
    )


def expire_job_results(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    retention: int = RESULT_RETENTION,
) -> DataFrame:
    """Store the results of finished jobs, then delete those older than the retention period.

    The table stores the expiry cutoff as a watermark, so later runs do not reinsert deleted results.
    """
    events = read_table(spark, data_dir, "job_events")
    table = Workspace(spark, output_root).table("job_results")
    now_micros = events.selectExpr("nvl(max(unix_micros(ts)), 0)").first()[0]
    results = checkpoint(job_results(get_latest_events(events, "result"), retention))
    table.replace(
        results if table.mark is None else results.filter(_expires_after(table.mark))
    )
    delete_expired(table, now_micros)
    return results.withColumn("expired", ~_expires_after(now_micros)).selectExpr(
        "job_id",
        "state",
        "finished_at",
        "expires_at",
        "expired",
        "if(expired, NULL, result) AS result",
    )


def job_results(latest_events: DataFrame, retention: int) -> DataFrame:
    """Return the result and expiry time of every job whose latest event has a terminal state."""
    finished = latest_events.filter(col("state").isin(*FINAL_STATES))
    expires_at = add_seconds("ts", retention).alias("expires_at")
    return finished.select(
        "job_id", "state", col("ts").alias("finished_at"), expires_at, "result"
    )


def delete_expired(table: Table, now_micros: int) -> None:
    """Delete results that expire at or before `now_micros`. This operation is idempotent."""
    table.replace(table.read().filter(_expires_after(now_micros)), mark=now_micros)
    table.drop_superseded()


def overdue_jobs(
    spark: SparkSession, data_dir: str, limit: int = RUN_TIME_LIMIT
) -> DataFrame:
    """Find runs that exceeded the time limit. Unfinished runs are measured up to the latest event time.

    A run begins with a STARTED event and ends with the job's next SUCCESS, FAILURE, REVOKED or RETRY.
    """
    events = read_table(spark, data_dir, "job_events")
    duration = micros_between("started_at", "nvl(ended_at, now)")
    return (
        runs(events)
        .withColumn("now", latest_event_time(events))
        .filter(duration > limit * _MICROS_PER_SECOND)
        .withColumn("seconds", duration / _MICROS_PER_SECOND)
        .drop("now")
    )


def worker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitoring metrics per worker: runs by outcome, busy time, median run time and current task counts.

    A run is attributed to the worker that started it. Durations cover finished runs only, and the median is exact.
    """
    duration = micros_between("started_at", "ended_at").alias("micros")
    all_runs = runs(read_table(spark, data_dir, "job_events")).fillna(
        {"worker": "unknown"}
    )
    all_runs = checkpoint(all_runs.select("worker", "end_state", duration))
    end_states = {
        "succeeded": "SUCCESS",
        "failed": "FAILURE",
        "revoked": "REVOKED",
        "retried": "RETRY",
    }
    totals = all_runs.groupBy("worker").agg(
        count("*").alias("runs"),
        *[
            expr(f"count_if(end_state = '{state}') AS {name}")
            for name, state in end_states.items()
        ],
        expr("count_if(end_state IS NULL) AS still_open"),
        expr(
            f"double(sum(cast(micros AS DECIMAL(19)))) / {_MICROS_PER_SECOND} AS busy_seconds"
        ),
    )
    medians = exact_median(all_runs, "worker", "micros", _MICROS_PER_SECOND)
    task_counts = (
        read_table(spark, data_dir, "worker_tasks")
        .select("worker", "list_name", "slot")
        .distinct()
        .groupBy("worker")
        .agg(
            *[
                expr(f"count_if(list_name = '{name}') AS {name}_tasks")
                for name in ("active", "reserved")
            ]
        )
    )
    return (
        totals.join(
            medians.selectExpr(
                "worker", f"median / {_MICROS_PER_SECOND} AS median_seconds"
            ),
            "worker",
            "left",
        )
        .join(task_counts, "worker", "full")
        .fillna(0, [*totals.columns, *task_counts.columns])
    )


def _expires_after(micros: int) -> Column:
    return expr(f"expires_at > timestamp_micros({micros})")
