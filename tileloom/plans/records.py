"""Jobs that process the JSON records of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    count_if,
    expr,
    sort_array,
    struct,
)

from tileloom.functions.times import month_number, utc_date
from tileloom.operators.records import parse_records
from tileloom.session import checkpoint
from tileloom.settings import RUN_TIME_LIMIT
from tileloom.sinks.table import Table
from tileloom.sources.tables import read_table
from tileloom.workspace import Workspace

# Columns of an image's latest record. Order matters: the first two are the sort key that selects the record.
_LATEST_RECORD_COLUMNS = [
    "processed_at",
    "record_id",
    "model",
    "psnr_db",
    "enhanced_path",
    "local_fallback",
]


def load_run_records(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load run records into a typed table partitioned by UTC date, and quarantine invalid records.

    Returns one row per record with status "ok", "incomplete" (missing image ID or timestamp) or "bad_json". A value
    of the wrong type becomes null without affecting other fields. Writes the `run_records` and `bad_run_records`
    tables.
    """
    workspace = Workspace(spark, output_root)
    records = checkpoint(parse_records(read_table(spark, data_dir, "run_records")))
    valid_records = records.filter("status = 'ok'").drop("status", "rejected_body")
    valid_records = valid_records.withColumn("run_date", utc_date("processed_at")).hint(
        "rebalance", "run_date"
    )
    workspace.table("run_records").replace(valid_records, ["run_date"])
    quarantine_rows = records.selectExpr(
        "record_id", "received_at", "rejected_body AS body", "status AS reason"
    )
    workspace.table("bad_run_records").replace(quarantine_rows.filter("reason != 'ok'"))
    return records.drop("received_at", "rejected_body")


def merge_run_records(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Keep the latest record for each image, merging records in monthly batches by arrival time.

    Returns the `current_records` table, including each image's number of `runs` and when it was first processed.
    """
    workspace = Workspace(spark, output_root)
    month_column = month_number("received_at").alias("month")
    records = checkpoint(
        _read_valid_records(spark, data_dir).select(
            "image_id", *_LATEST_RECORD_COLUMNS, month_column
        )
    )
    months = records.agg(sort_array(collect_set("month"))).first()[0]
    for batch in [records.filter(f"month = {month}") for month in months] or [records]:
        current = merge_records(batch, workspace)
    return current.read().select(
        "image_id",
        "record_id",
        "processed_at",
        *_LATEST_RECORD_COLUMNS[2:],
        "runs",
        "first_processed_at",
    )


def merge_records(batch: DataFrame, workspace: Workspace) -> Table:
    """Upsert parsed records into `current_records`, keeping the latest by `processed_at` regardless of arrival order.

    New records are appended to a history table, from which the current table is updated incrementally. Each record
    is therefore counted once regardless of batching, and an interrupted merge is completed by the next one.
    """
    history = workspace.table("record_history")
    current = workspace.table("current_records")
    batch = batch.select("image_id", *_LATEST_RECORD_COLUMNS)
    history.append(batch.join(history.read_or_empty(batch), "record_id", "left_anti"))
    updates = history.appended_since(current.mark or 0).selectExpr(
        "*", "1L AS runs", "processed_at AS first_processed_at"
    )
    merged = (
        updates.unionByName(
            current.read_or_empty(updates).join(
                updates.select("image_id"), "image_id", "left_semi"
            )
        )
        .groupBy("image_id")
        .agg(
            F.max(struct(*_LATEST_RECORD_COLUMNS)).alias("winner"),
            F.sum("runs").alias("runs"),
            F.min("first_processed_at").alias("first_processed_at"),
        )
    )
    current.upsert(
        merged.select("image_id", "winner.*", "runs", "first_processed_at"),
        ["image_id"],
        history.version,
    )
    return current


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput in tiles per second, quality and storage failures per day and model.

    `unchanged` counts runs with an infinite PSNR, which are excluded from the mean PSNR.
    """
    timed_filter = (
        "FILTER (WHERE num_tiles IS NOT NULL AND inference_time_sec IS NOT NULL)"
    )
    return (
        _read_valid_records(spark, data_dir)
        .groupBy(
            utc_date("processed_at").alias("run_date"),
            expr("nvl(model, 'unknown') AS model"),
        )
        .agg(
            count("*").alias("runs"),
            count_if("local_fallback").alias("fallbacks"),
            expr("count_if(abs(psnr_db) = double('Infinity')) AS unchanged"),
            expr("nvl(sum(num_tiles), 0) AS tiles"),
            expr(
                f"sum(num_tiles) {timed_filter} / greatest(sum(inference_time_sec) {timed_filter}, 1e-6) AS tiles_per_sec"
            ),
            expr(
                "avg(psnr_db) FILTER (WHERE abs(psnr_db) < double('Infinity')) AS mean_psnr_db"
            ),
            avg("ssim").alias("mean_ssim"),
        )
    )


def fit_runtime_model(
    spark: SparkSession, data_dir: str, limit: int = RUN_TIME_LIMIT
) -> DataFrame:
    """Fit a linear regression of inference time on tile count per model, to predict which images exceed `limit`.

    `tiles_at_limit` is the tile count at which the predicted time reaches the limit. The fit is null for a model
    with only one distinct tile count.
    """
    return (
        _read_valid_records(spark, data_dir)
        .filter("num_tiles > 0 AND inference_time_sec > 0")
        .selectExpr(
            "nvl(model, 'unknown') AS model",
            "double(num_tiles) AS x",
            "inference_time_sec AS y",
        )
        .groupBy("model")
        .agg(
            count("*").alias("runs"),
            expr("avg(x) AS mean_x"),
            expr("avg(y) AS mean_y"),
            expr("if(min(x) < max(x), var_pop(x), NULL) AS var_x"),
            expr("if(min(y) < max(y), var_pop(y), NULL) AS var_y"),
            expr("if(min(y) < max(y), covar_pop(x, y), 0) AS covariance"),
        )
        .selectExpr(
            "model",
            "runs",
            "mean_y - covariance / var_x * mean_x AS base_seconds",
            "covariance / var_x AS seconds_per_tile",
            "try_divide(covariance * covariance, var_x * var_y) AS r_squared",
            f"if(seconds_per_tile > 0, ({limit} - base_seconds) / seconds_per_tile, NULL) AS tiles_at_limit",
        )
    )


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "run_records")).filter(
        "status = 'ok'"
    )
