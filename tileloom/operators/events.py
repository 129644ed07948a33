"""Transform job queue events. Each job's events are ordered by `ts`, then `event_id`, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, struct

from tileloom.functions.times import MINUTE, period_number

# Terminal job states, and states that end a single run of a job.
FINAL_STATES = ("SUCCESS", "FAILURE", "REVOKED")
RUN_ENDING_STATES = (*FINAL_STATES, "RETRY")

# Task name that workers report for upload processing.
UPLOAD_TASK = "app.tasks.process_uploaded_image"

_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_ID_PREFIX_LENGTH = 3
_SLICE_SECONDS = 10 * MINUTE


def get_latest_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return `ts`, `event_id`, `state` and `columns` from each job's latest event, plus `first_seen_at`.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    return (
        events.groupBy("job_id")
        .agg(
            F.max(struct("ts", "event_id", "state", *columns)).alias("latest"),
            F.min("ts").alias("first_seen_at"),
        )
        .select("job_id", "latest.*", "first_seen_at")
    )


def latest_event_time(events: DataFrame) -> Column:
    """Return the maximum event `ts` as a scalar subquery, used as the queue's current time."""
    return events.agg(F.max("ts")).scalar()


def filter_run_boundaries(events: DataFrame) -> DataFrame:
    """Return the events that start or end a run."""
    boundaries = events.filter(col("state").isin("STARTED", *RUN_ENDING_STATES))
    return boundaries.select("job_id", "event_id", "ts", "state", "worker")


def runs(events: DataFrame) -> DataFrame:
    """Return one row per STARTED event, with `ended_at` and `end_state` from the job's next end event, if any.

    A window partitioned only by job would be skewed by a job that restarts endlessly. The window is therefore
    also partitioned by time slice, and only each slice's first end event is propagated to earlier slices.
    """
    end_event = expr("if(state = 'STARTED', NULL, struct(ts, event_id, state))")
    boundaries = filter_run_boundaries(events).withColumn(
        "slice", period_number("ts", _SLICE_SECONDS)
    )
    event_window = Window.partitionBy("job_id", "slice").orderBy(
        desc("ts"), desc("event_id")
    )
    slice_window = Window.partitionBy("job_id").orderBy(desc("slice"))
    next_end_by_slice = (
        boundaries.groupBy("job_id", "slice")
        .agg(F.min(end_event).alias("ending"))
        .withColumn(
            "ending",
            F.min("ending").over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    return (
        boundaries.distinct()
        .withColumn(
            "near_ending",
            F.min(end_event).over(
                event_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("state = 'STARTED'")
        .join(next_end_by_slice, ["job_id", "slice"])
        .selectExpr(
            "event_id",
            "job_id",
            "worker",
            "ts AS started_at",
            "nvl(near_ending, ending).ts AS ended_at",
            "nvl(near_ending, ending).state AS end_state",
        )
    )


def extract_candidate_job_ids(
    tasks: DataFrame, jobs: DataFrame, job_predicate: str = "true"
) -> DataFrame:
    """Extract the distinct `job_id` candidates from each upload task's arguments, for an equi-join with `jobs`.

    Candidates are all UUIDs in the text, including overlapping matches. For job IDs that are not UUIDs,
    substrings with the same prefix and length are also included, so no match is missed for any job that
    satisfies `job_predicate`.
    """
    id_format_expr = (
        f"struct(left(job_id, {_ID_PREFIX_LENGTH}) AS start, length(job_id) AS size)"
    )
    # A filter would be pushed down into a separate scan; a conditional lets Spark reuse the shuffle behind `jobs`.
    non_uuid_format_expr = rf"if({job_predicate} AND job_id NOT RLIKE r'\A{_UUID}\z', {id_format_expr}, NULL)"
    non_uuid_formats = jobs.agg(collect_set(expr(non_uuid_format_expr))).scalar()
    uuids = f"regexp_extract_all(args, '(?=({_UUID}))')"
    prefix_positions = "filter(sequence(1, length(args) + 1), at -> substring(args, at, length(form.start)) = form.start)"
    matched_formats = "filter(forms, form -> contains(args, form.start))"
    non_uuids = f"flatten(transform({matched_formats}, form -> transform({prefix_positions}, at -> substring(args, at, form.size))))"
    return (
        tasks.filter(col("task_name") == UPLOAD_TASK)
        .withColumn("forms", non_uuid_formats)
        .selectExpr(
            "task_id",
            "worker",
            "list_name",
            "slot",
            f"explode(array_union({uuids}, {non_uuids})) AS job_id",
        )
    )


def with_user_status(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the user-facing `status` column. A pending job already assigned to a worker is "processing"."""
    assigned_jobs = (
        extract_candidate_job_ids(tasks, jobs, "state = 'PENDING'")
        .selectExpr("job_id", "true AS held")
        .distinct()
    )
    status_expr = """CASE state WHEN 'SUCCESS' THEN 'completed' WHEN 'FAILURE' THEN 'failed'
                           WHEN 'STARTED' THEN 'processing' WHEN 'PENDING' THEN if(held, 'processing', 'queued')
                           ELSE state END"""
    return (
        jobs.join(assigned_jobs, "job_id", "left")
        .withColumn("status", expr(status_expr))
        .drop("held")
    )
