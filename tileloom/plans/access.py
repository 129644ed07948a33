"""Batch jobs on the store's access log. Entries have no primary key; rows equal in all columns are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    percentile_approx,
    to_timestamp,
    trunc,
    unix_date,
)

from tileloom.functions.times import DAY, MINUTE, in_range, period_number, utc_date
from tileloom.session import checkpoint
from tileloom.sinks.access_log import append_log_lines, to_log_lines
from tileloom.sources.tables import read_table
from tileloom.workspace import Workspace

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def traffic_aggregates() -> list[Column]:
    """Return the aggregates `calls`, `failures` and `bytes_moved`. `bytes_moved` includes successful calls only."""
    return [
        expr("count(*) AS calls"),
        expr("count_if(NOT success) AS failures"),
        expr("nvl(sum(if(success, size_bytes, 0)), 0) AS bytes_moved"),
    ]


def write_access_log(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Flush the log to JSON Lines files one month at a time, then aggregate the files' contents.

    Each flush appends only the lines missing from that month's files. The job is therefore idempotent and can be
    rerun after an interruption or on a table that has grown, even with late-arriving or closely spaced entries.
    """
    log = Workspace(spark, output_root).table("access_log")
    entries = read_table(spark, data_dir, "access_log")
    existing_lines = log.read() if log.version else None
    days = entries.select(utc_date("ts").alias("day"))
    month_ranges = days.groupBy(trunc("day", "month")).agg(
        unix_date(F.min("day")), unix_date(F.max("day"))
    )
    for _, first_day, last_day in sorted(month_ranges.collect()) or [(None, 0, 0)]:
        lines = to_log_lines(
            entries.filter(
                in_range("ts", first_day * DAY * 10**6, (last_day + 1) * DAY * 10**6)
            ).distinct()
        )
        if existing_lines is not None:
            lines = lines.exceptAll(
                existing_lines.filter(
                    unix_date("log_date").between(first_day, last_day)
                )
            )
        append_log_lines(log, lines)
    return (
        log.read()
        .groupBy("log_date", "operation", col("user").alias("user_name"))
        .agg(
            count("*").alias("entries"),
            expr("count_if(NOT success) AS failures"),
            expr("nvl(sum(size_bytes), 0) AS total_bytes"),
            expr("nvl(sum(length(error)), 0) AS error_chars"),
            F.max(to_timestamp("timestamp")).alias("last_ts"),
        )
    )


def access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise traffic, failures and latency per UTC day and operation."""
    latency_aggregates = [
        avg("duration_ms").alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
    ]
    call_metrics = ["calls", "failures", "failures / calls AS failure_rate"]
    return (
        read_table(spark, data_dir, "access_log")
        .distinct()
        .groupBy(utc_date("ts").alias("log_date"), "operation")
        .agg(
            *traffic_aggregates(),
            count_distinct("path").alias("paths"),
            *latency_aggregates,
        )
        .selectExpr(
            "log_date",
            "operation",
            *call_metrics,
            "paths",
            "bytes_moved",
            "mean_ms",
            "max_ms",
        )
    )


def store_outages(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = 5, min_failures: int = 3
) -> DataFrame:
    """Detect store outages and count the writes lost in each.

    A bad minute is one in which most calls failed. Bad minutes at most `max_gap_minutes` apart form one outage.
    A failed write is lost if no later write to its path succeeded.
    """
    entries = read_table(spark, data_dir, "access_log").withColumn(
        "minute", period_number("ts", MINUTE)
    )
    bad_minutes = (
        entries.distinct()
        .groupBy("minute")
        .agg(*traffic_aggregates())
        .filter("2 * failures > calls")
    )
    bad_minutes = checkpoint(
        _with_outage_starts(checkpoint(bad_minutes), max_gap_minutes)
    )

    last_successes = (
        entries.filter("operation = 'write' AND success")
        .groupBy("path")
        .agg(F.max("ts").alias("saved_at"))
    )
    lost_writes = (
        entries.filter("operation = 'write' AND NOT success")
        .groupBy("minute", "path")
        .agg(F.max("ts").alias("ts"))
        .join(bad_minutes, "minute")
        .groupBy("outage", "path")
        .agg(F.max("ts").alias("failed_at"))
        .join(last_successes, "path", "left")
        .filter("saved_at IS NULL OR saved_at <= failed_at")
        .groupBy("outage")
        .agg(count("*").alias("lost_writes"))
    )
    return (
        bad_minutes.groupBy("outage")
        .agg(
            expr(f"timestamp_seconds(min(minute) * {MINUTE}) AS started_at"),
            expr(f"timestamp_seconds((max(minute) + 1) * {MINUTE}) AS ended_at"),
            expr("int(count(*)) AS bad_minutes"),
            F.sum("calls").alias("calls"),
            F.sum("failures").alias("failures"),
        )
        .filter(f"failures >= {min_failures}")
        .join(lost_writes, "outage", "left")
        .fillna(0, ["lost_writes"])
        .drop("outage")
    )


def access_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency by operation and success, using mergeable sketches to avoid a sort."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        read_table(spark, data_dir, "access_log")
        .filter("duration_ms IS NOT NULL")
        .groupBy("operation", "success")
        .agg(
            count("*").alias("calls"),
            F.max("duration_ms").alias("max_ms"),
            percentile_approx(
                "duration_ms", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
        .selectExpr(
            "* EXCEPT (found)",
            *[f"found[{index}] AS {name}" for index, name in enumerate(quantiles)],
        )
    )


def access_hot_paths(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the paths that receive at least `min_share` of all calls. `min_share` must be at least 0.0002.

    A fixed-size, mergeable frequent-items sketch finds all candidate paths. Only those are counted exactly.
    """
    entries = read_table(spark, data_dir, "access_log")
    candidates = entries.freqItems(["path"], min_share / 2).selectExpr(
        "explode(path_freqItems) AS path"
    )
    return (
        entries.join(broadcast(candidates), "path", "left_semi")
        .groupBy("path")
        .agg(count("*").alias("calls"))
        .withColumn("total_calls", entries.agg(count("*")).scalar())
        .filter(col("calls") >= min_share * col("total_calls"))
    )


def _with_outage_starts(bad_minutes: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize bad minutes, adding `outage`, the first minute of the outage that each belongs to.

    A minute starts an outage if none of the previous `max_gap` minutes is bad. The window is partitioned by day,
    so an outage that crosses midnight looks up its start in an array of each day's last outage start.
    """
    continuation_minutes = bad_minutes.selectExpr(
        f"explode(slice(sequence(minute, minute + {max_gap}), 2, {max_gap})) AS minute"
    )
    starts = bad_minutes.join(continuation_minutes, "minute", "left_anti").selectExpr(
        "minute", "minute AS start"
    )
    day = expr(f"floor(minute / {DAY // MINUTE})")
    last_starts = (
        starts.groupBy(day)
        .agg(F.max("start").alias("start"))
        .agg(collect_list("start"))
        .scalar()
    )
    return (
        bad_minutes.join(starts, "minute", "left")
        .withColumn(
            "start", F.max("start").over(Window.partitionBy(day).orderBy("minute"))
        )
        .withColumn("last_starts", last_starts)
        .selectExpr(
            *bad_minutes.columns,
            "nvl(start, array_max(filter(last_starts, last -> last < minute))) AS outage",
        )
    )
