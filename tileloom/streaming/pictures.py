"""Streaming services that process images as they arrive. No batch reads a table written by earlier batches."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.streaming import StreamingQuery

from tileloom.functions import paths
from tileloom.plans.enhancement import RUN_KEY, inspected_files
from tileloom.plans.uploads import accept_and_process
from tileloom.session import checkpoint
from tileloom.settings import DEFAULT_SETTINGS, Settings
from tileloom.sources.files import list_skipped_files, read_files, stream_folder
from tileloom.streaming.inbox import Inbox
from tileloom.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    replay,
    start,
    start_stateful_query,
)
from tileloom.streaming.state import deduplicate_by_key
from tileloom.workspace import Workspace

# The latest version of each image is stored in this folder instead of a run date folder.
LATEST_FOLDER = "latest"
# How often a watched folder is scanned for files that Spark's file source skips.
SWEEP_SECONDS = 300


def process_uploads_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the uploads through `serve_uploads` and return every job's outcome."""
    workspace = Workspace(spark, output_root)
    replay(serve_uploads, workspace, data_dir, "uploads")
    return workspace.table("upload_outcomes").read()


def serve_uploads(
    uploads: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Accept and process each upload once, even if it is duplicated or arrives late.

    Every job id seen so far is kept in Spark's state store.
    """

    def process_batch(new_uploads: DataFrame, batch_id: int) -> None:
        workspace.table("upload_outcomes").append(
            accept_and_process(new_uploads, workspace, settings), mark=batch_id
        )

    return start_stateful_query(
        deduplicate_by_key(uploads, "job_id"),
        "upload_outcomes",
        process_batch,
        workspace,
        schedule,
        "append",
    )


def enhance_images_stream(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay the image files through `serve_latest_pictures` and return the latest result for each image id."""
    workspace = Workspace(spark, output_root)
    replay(serve_latest_pictures, workspace, data_dir, "image_files")
    return latest_pictures(workspace)


def latest_pictures(workspace: Workspace) -> DataFrame:
    """Return each image id's `files` and `rejected_files` counts and the metrics of its latest valid file."""
    latest = _aggregate_by_image(workspace.table("latest_pictures").read())
    return latest.select("image_id", "files", "rejected_files", "winner.*").drop(
        "arrived_at"
    )


def serve_latest_pictures(
    files: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the enhanced version of each image id's latest valid file. Older or invalid files never overwrite it.

    A file's validity is known only after its batch has decoded it, which is too late for Spark's state. Each batch
    therefore looks up the current file in each image id's metadata record, and appends its own counts and results.
    """
    latest_table = workspace.table("latest_pictures")
    quarantine_table = workspace.table("quarantined_files")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if latest_table.has_reached(batch_id):
            return
        batch_df = batch_df.withColumn("run_date", lit(LATEST_FOLDER))
        stored_files = _get_stored_files(batch_df, workspace, settings)
        # A file older than the stored one is never enhanced, but must still be validated.
        with inspected_files(batch_df, settings, doubtful=stored_files) as inspection:
            latest_files = inspection.winners()
            # Reprocess the stored file if an interrupted attempt of this same batch wrote it.
            should_enhance = "stored IS NULL OR (arrived_at, file_id) >= (stored.arrived_at_utc, stored.file_id)"
            latest_files = (
                latest_files.join(stored_files, RUN_KEY, "left")
                .filter(should_enhance)
                .select(latest_files.columns)
            )
            results = inspection.enhance(latest_files, workspace)
        rejected_files = inspection.rejects(latest_files, results)
        quarantine_table.append(rejected_files, mark=batch_id)

        updates = [
            inspection.verdicts.selectExpr(
                "image_id", "1L AS files", "0L AS rejected_files"
            ),
            rejected_files.selectExpr("image_id", "1L AS rejected_files"),
            results.selectExpr(
                "image_id",
                "struct(arrived_at, file_id, num_tiles, psnr_db, ssim, sha256) AS winner",
            ),
        ]
        latest_table.append(
            _aggregate_by_image(
                reduce(
                    partial(DataFrame.unionByName, allowMissingColumns=True), updates
                )
            ),
            mark=batch_id,
        )

    return start(files, "latest_pictures", process_batch, workspace, schedule)


def watch_folder(
    folder: str,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Run `serve_latest_pictures` on all files that arrive in a folder, including empty and hidden files."""
    spark = workspace.spark
    inbox = Inbox(workspace, "watch_folder", "image_files")

    def ingest_skipped_files() -> None:
        inbox.deliver(inbox.undelivered(list_skipped_files(spark, folder)))

    ingest_skipped_files()
    query = serve_latest_pictures(
        stream_folder(spark, folder).union(inbox.stream()),
        workspace,
        settings,
        schedule,
    )
    try:
        while not query.awaitTermination(SWEEP_SECONDS):
            ingest_skipped_files()
    finally:
        query.stop()


def _get_stored_files(
    files: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Return the image ids that have a metadata record, with the arrival time and id of the `stored` file."""
    num_partitions = workspace.spark.sparkContext.defaultParallelism
    metadata_paths = (
        files.select(RUN_KEY)
        .distinct()
        .repartition(num_partitions)
        .withColumn("path", paths.metadata_path(settings.layout))
    )
    stored_col = from_json(
        col("content").cast("string"), "arrived_at_utc TIMESTAMP, file_id BIGINT"
    ).alias("stored")
    records = read_files(metadata_paths, workspace.store, "path").select(
        *RUN_KEY, stored_col
    )
    return checkpoint(records.filter("stored.arrived_at_utc IS NOT NULL"))


def _aggregate_by_image(updates: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("files", "rejected_files")]
    return updates.groupBy("image_id").agg(*totals, F.max("winner").alias("winner"))
