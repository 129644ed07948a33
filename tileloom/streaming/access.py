"""Streaming services that consume the store's access log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from tileloom.functions.times import HOUR, period_start, add_seconds
from tileloom.operators.summaries import (
    SUMMARY_KEY,
    daily_summaries,
    build_range_report,
    trailing_ranges,
)
from tileloom.plans.access import traffic_aggregates
from tileloom.sinks.table import COMPACTION_THRESHOLD, Table
from tileloom.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    replay,
    replay_in_order,
    start,
    start_upsert_sink,
)
from tileloom.workspace import Workspace

# Entries flushed more than this long after their event time are routed to `late_entries`.
LATENESS_THRESHOLD = HOUR
# Deduplication state retention: how far out of order a duplicate can arrive and still be detected.
STATE_RETENTION = HOUR

_HOUR_KEY = ["window_start", "operation"]


def access_totals_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the log through `serve_access_totals` and return the final totals."""
    workspace = Workspace(spark, output_root)
    replay(serve_access_totals, workspace, data_dir, "access_log")
    return workspace.table("access_totals").read()


def serve_access_totals(
    entries: DataFrame, workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain running totals per operation, including duplicate and late rows."""
    totals = entries.groupBy("operation").agg(
        *traffic_aggregates(),
        avg("duration_ms").alias("mean_ms"),
        F.max("ts").alias("last_ts"),
    )
    return start_upsert_sink(
        totals, "access_totals", ["operation"], workspace, schedule
    )


def access_range_report(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    spans: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Report calls, distinct paths and tail latency per operation for each date's trailing day, week and month.

    The log is replayed through `serve_daily_summaries`, and the report reads only the stored summaries. Distinct
    path counts and the 95th percentile are approximate. Use `build_range_report` for any other date range.
    """
    workspace = Workspace(spark, output_root)
    replay_in_order(
        serve_daily_summaries, workspace, data_dir, "access_log", count_copies=True
    )
    summaries = workspace.table("daily_summaries").read()
    return build_range_report(summaries, trailing_ranges(summaries, spans))


def serve_daily_summaries(
    entries: DataFrame, workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a bounded-size summary per day and operation. Late entries always count towards their event date."""
    return start_upsert_sink(
        daily_summaries(entries), "daily_summaries", SUMMARY_KEY, workspace, schedule
    )


def access_windows_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the log through `serve_hourly_health` and return the final hourly rows."""
    workspace = Workspace(spark, output_root)
    replay_in_order(serve_hourly_health, workspace, data_dir, "access_log", strict=True)
    return workspace.table("hourly_health").read()


def serve_hourly_health(
    entries: DataFrame, workspace: Workspace, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain hourly store health metrics, deduplicating entries and routing very late ones to `late_entries`.

    Duplicates have the same `flushed_at` and the stream is ordered by it, so only the last hour of entries
    is retained between batches. Spark's streaming `dropDuplicates` would first write every entry in a batch to
    its state store, which is several times more expensive and sends all duplicates of a hot key to one task.
    """
    hourly, dedup_state, late_entries = map(
        workspace.table, ("hourly_health", "recent_entries", "late_entries")
    )
    is_late = col("flushed_at") > add_seconds("ts", LATENESS_THRESHOLD)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        late_entries.append(batch.filter(is_late), mark=batch_id)
        combined = batch.filter(~is_late).withColumn("new", lit(True))
        combined = combined.unionByName(
            dedup_state.read_or_empty(batch).withColumn("new", lit(False))
        )
        new_entries = (
            combined.groupBy(*batch.columns)
            .agg(bool_and("new").alias("new"))
            .filter("new")
        )
        hourly.upsert(_merge_hourly_totals(new_entries, hourly), _HOUR_KEY, batch_id)
        if (batch_id + 1) % COMPACTION_THRESHOLD == 0:
            hourly.replace(hourly.read())
        is_recent = (
            add_seconds("flushed_at", STATE_RETENTION)
            >= combined.agg(F.max("flushed_at")).scalar()
        )
        dedup_state.replace(
            combined.filter(is_recent).drop("new").distinct(), mark=batch_id
        )

    return start(entries, "hourly_health", process_batch, workspace, schedule)


def _merge_hourly_totals(entries: DataFrame, hourly: Table) -> DataFrame:
    """Return updated totals for the (hour, operation) keys affected by the entries."""
    increments = entries.withColumn("window_start", period_start("ts", HOUR)).groupBy(
        *_HOUR_KEY
    )
    increments = increments.agg(
        *traffic_aggregates(), F.max("duration_ms").alias("max_ms")
    )
    totals = [F.sum(name).alias(name) for name in ("calls", "failures", "bytes_moved")]
    return (
        increments.withColumn("changed", lit(True))
        .unionByName(hourly.read_or_empty(increments), allowMissingColumns=True)
        .groupBy(*_HOUR_KEY)
        .agg(
            *totals,
            F.max("max_ms").alias("max_ms"),
            bool_or("changed").alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )
