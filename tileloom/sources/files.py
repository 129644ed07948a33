"""Read image files into DataFrames with the `image_files` schema."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tileloom.folders import Folder
from tileloom.operators.rows import Row, map_rows
from tileloom.session import checkpoint
from tileloom.store import Store

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
LISTING_SCHEMA = "location STRING, modificationTime TIMESTAMP, length BIGINT"

_URI_PREFIX_PATTERN = r"^[^:/]+:(//[^/]*)?"
_TASK_BYTES = 128 << 20


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder or matching a glob. `image_id` is the file name without its extension."""
    return _as_image_files(_load_binary_files(spark.read, folder)).union(
        list_skipped_files(spark, folder)
    )


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that Spark's file sources skip: empty files and names starting with "." or "_"."""
    base = Folder(spark, folder)
    uri_prefix = re.match(_URI_PREFIX_PATTERN, base.root)[0]
    store = Store(f"{uri_prefix}/")
    root_paths = [match.removeprefix(uri_prefix) for match in base.matches()]
    listing = list_files(spark, store, root_paths).withColumn(
        "path", concat(lit(uri_prefix), "location")
    )
    skipped = listing.join(_load_binary_files(spark.read, folder), "path", "left_anti")
    return _as_image_files(
        read_files(_partition_by_size(checkpoint(skipped), "path"), store, "location")
    )


def list_files(spark: SparkSession, store: Store, root_paths: list[str]) -> DataFrame:
    """Recursively list files at or under the paths as `LISTING_SCHEMA`. Each directory level is listed in parallel."""
    folders = spark.range(1).select(
        explode(lit(root_paths).cast("array<string>")).alias("folder")
    )
    levels = []
    while count := folders.count():
        partitioned = folders.repartition(
            min(count, spark.sparkContext.defaultParallelism)
        )
        levels.append(
            checkpoint(
                map_rows(
                    partitioned, partial(_list, store=store), LISTING_SCHEMA, ["folder"]
                )
            )
        )
        folders = levels[-1].filter("length IS NULL").selectExpr("location AS folder")
    return reduce(
        DataFrame.union, levels or [spark.createDataFrame([], LISTING_SCHEMA)]
    ).filter("length IS NOT NULL")


def read_one_file(
    spark: SparkSession, path: str, image_id: str | None = None
) -> DataFrame:
    """Read a single file with `arrived_at` set to the current time. `content` is null if the file does not exist."""
    folder, name = Folder(spark, path).root.rsplit("/", 1)
    entry = path, datetime.now(timezone.utc), f"/{name}"
    listing = spark.createDataFrame(
        [entry], "path STRING, modificationTime TIMESTAMP, location STRING"
    )
    file = _as_image_files(read_files(listing.coalesce(1), Store(folder), "location"))
    return file if image_id is None else file.withColumn("image_id", lit(image_id))


def stream_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive. Unlike `read_folder`, this omits the files returned by `list_skipped_files`."""
    return _as_image_files(_load_binary_files(spark.readStream, folder))


def as_uploads(files: DataFrame, params: str | None = None) -> DataFrame:
    """Convert files to the `uploads` schema. `job_id` hashes the file and its params, so it is stable on retry."""
    digest = md5(concat_ws("|", "path", md5("content"), lit(params)))
    return files.filter("content IS NOT NULL").select(
        regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        ).alias("job_id"),
        col("arrived_at").alias("uploaded_at"),
        substring_index("path", "/", -1).alias("filename"),
        lit(params).cast("string").alias("params"),
        "content",
    )


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add `content` to a listing whose `location` is relative to the folder. Missing files get null.

    The listing is range-partitioned by arrival time and each task reads its own files, so content is never shuffled.
    """
    store = Store(Folder(listing.sparkSession, folder).root)
    existing = list_files(listing.sparkSession, store, ["/"]).selectExpr(
        "location", "length", "location AS found"
    )
    partitioned = _partition_by_size(
        checkpoint(listing.join(existing, "location", "left")), "arrived_at", "location"
    )
    return read_files(partitioned, store, "found").drop("length", "found")


def read_files(rows: DataFrame, store: Store, path_col: str) -> DataFrame:
    """Add the `content` of the file named in `path_col`, or null if it is missing. No directory listing is needed."""

    def read_partition(partition: Iterator[Row]) -> Iterator[Row]:
        for row in partition:
            yield {
                **row,
                "content": (
                    store.read_if_present(row[path_col]) if row[path_col] else None
                ),
            }

    return map_rows(rows, read_partition, "content BINARY")


def _list(rows: Iterator[Row], store: Store) -> Iterator[Row]:
    """Yield each folder's direct children, or the path itself if it is a file. Subfolders have no `length`."""
    for row in rows:
        path = row["folder"]
        file_info = store.status(row["folder"])
        for entry in [file_info] if file_info else store.children(path):
            location = path if file_info else f"{path.rstrip('/')}/{entry.base_name}"
            if entry.is_file:
                yield {
                    "location": location,
                    "modificationTime": entry.mtime,
                    "length": entry.size,
                }
            elif entry.type == fs.FileType.Directory:
                yield {"location": location}


def _partition_by_size(listing: DataFrame, *range_cols: str) -> DataFrame:
    """Range-partition a materialized listing, scaling the partition count with the total file size."""
    count, size = listing.agg(F.count("*"), F.sum("length")).first()
    num_tasks = max(
        (size or 0) // _TASK_BYTES + 1,
        min(count, listing.sparkSession.sparkContext.defaultParallelism),
    )
    return listing.repartitionByRange(num_tasks, *range_cols)


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )


def _as_image_files(files: DataFrame) -> DataFrame:
    return files.select(
        xxhash64("path").alias("file_id"),
        regexp_extract("path", r"([^/]+?)(\.[^./]*)?\z", 1).alias("image_id"),
        "path",
        col("modificationTime").alias("arrived_at"),
        "content",
    )
