"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "image_files": "file_id BIGINT, image_id STRING, path STRING, arrived_at TIMESTAMP, content BINARY",
    "archive_files": "file_id BIGINT, image_id STRING, path STRING, arrived_at TIMESTAMP, content BINARY",
    "model_files": "model_name STRING, task STRING, content BINARY",
    "uploads": "job_id STRING, uploaded_at TIMESTAMP, filename STRING, params STRING, content BINARY",
    "job_events": (
        "event_id BIGINT, job_id STRING, ts TIMESTAMP, received_at TIMESTAMP, state STRING, worker STRING, "
        "result STRING"
    ),
    "worker_tasks": "task_id STRING, worker STRING, list_name STRING, slot INT, task_name STRING, args STRING",
    "tiles": (
        "mosaic_id BIGINT, tile_index BIGINT, attempt INT, x INT, y INT, width INT, height INT, "
        "written_at TIMESTAMP, pixels BINARY"
    ),
    "image_pairs": (
        "pair_id BIGINT, chain_name STRING, original_height INT, original_width INT, original BINARY, "
        "processed_height INT, processed_width INT, processed BINARY"
    ),
    "scene_objects": "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP, body STRING",
    "band_lines": "scene_name STRING, band STRING, y INT, samples ARRAY<INT>",
    "areas": "area_name STRING, ring ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>",
    "run_records": "record_id BIGINT, received_at TIMESTAMP, body STRING",
    "stored_files": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    "access_log": (
        "path STRING, ts TIMESTAMP, operation STRING, size_bytes BIGINT, duration_ms DOUBLE, success BOOLEAN, "
        "error STRING, user_name STRING, flushed_at TIMESTAMP"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table from the Parquet files that arrive in a folder or its subfolders."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return stream_parquet(spark, folder, SCHEMAS[name], **rate_limit)


def stream_parquet(
    spark: SparkSession, folder: str, schema: str, **options: object
) -> DataFrame:
    """Stream Parquet files recursively. `folder` may be a glob, including one that matches a single file."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )
