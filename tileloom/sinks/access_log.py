"""Access logs: JSON Lines records with eight fields, partitioned by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tileloom.functions.times import iso_utc, utc_date
from tileloom.sinks.table import Table
from tileloom.workspace import Workspace

LOG_LINE_SCHEMA = (
    "timestamp STRING, operation STRING, path STRING, size_bytes BIGINT, duration_ms DOUBLE, success BOOLEAN, "
    "error STRING, user STRING, log_date DATE"
)


def read_store_calls(workspace: Workspace) -> DataFrame:
    """Read the access log of the workspace's store, or return an empty DataFrame if there is none."""
    if not (workspace.log_dir and workspace.folder.exists(workspace.log_dir)):
        return workspace.spark.createDataFrame([], LOG_LINE_SCHEMA)
    return workspace.spark.read.schema(LOG_LINE_SCHEMA).json(
        workspace.folder.uri(workspace.log_dir)
    )


def to_log_lines(access_log_df: DataFrame) -> DataFrame:
    """Convert rows of the `access_log` table to `LOG_LINE_SCHEMA`."""
    return access_log_df.select(
        iso_utc("ts").alias("timestamp"),
        "operation",
        "path",
        "size_bytes",
        "duration_ms",
        "success",
        "error",
        expr("coalesce(nullif(user_name, ''), 'unknown')").alias("user"),
        utc_date("ts").alias("log_date"),
    )


def append_log_lines(log_table: Table, lines_df: DataFrame) -> None:
    log_table.append(
        lines_df.hint("rebalance", "log_date"), ["log_date"], file_format="json"
    )
