"""Auditing for the service's jobs: file access from the store's access log, and metrics from job counters."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tileloom.functions import paths
from tileloom.operators.rows import Row, map_rows, spread
from tileloom.plans.enhancement import enhance_images
from tileloom.plans.harvest import harvest_scenes
from tileloom.plans.mosaics import export_mosaic_pictures
from tileloom.plans.uploads import accept_uploads, process_uploads
from tileloom.session import checkpoint
from tileloom.settings import DEFAULT_SETTINGS, Settings
from tileloom.sinks.access_log import read_store_calls
from tileloom.store import Store
from tileloom.workspace import Workspace


def trace_store_access(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the upload, harvest and export jobs against one store, read their files back, and audit the access log.

    Returns one row per expected output file, including those of failed jobs and mosaics too large to export.
    `written`, `checked` and `read_ok` indicate whether the log has a successful write, existence check and read
    of its `path`.
    """
    layout = settings.layout
    workspace = Workspace(spark, output_root, layout)
    job_args = spark, data_dir, workspace.folder.root
    expected_paths = {
        "upload": accept_uploads(*job_args, settings).select("stored_path").dropna(),
        "result": process_uploads(*job_args, settings).select(
            paths.result_path(layout)
        ),
        "harvest": harvest_scenes(*job_args, layout=layout)
        .select("image_path")
        .dropna(),
        "export": export_mosaic_pictures(*job_args, settings).select(
            paths.mosaic_path(layout)
        ),
    }
    files = reduce(
        DataFrame.union,
        (df.select("*", lit(source)) for source, df in expected_paths.items()),
    )
    files = spread(files.toDF("path", "source"), "path")
    files = checkpoint(
        map_rows(files, partial(_stat_and_read_files, store=workspace.store))
    )

    def build_success_filter(operation: str) -> str:
        return f"operation = '{operation}' AND success"

    access_summary = read_store_calls(workspace).groupBy("path")
    access_summary = access_summary.agg(
        expr(f"bool_or({build_success_filter('write')}) AS written"),
        expr(f"bool_or({build_success_filter('exists')}) AS checked"),
        expr(f"bool_or({build_success_filter('read')}) AS read_ok"),
        expr(
            f"max_by(size_bytes, timestamp) FILTER (WHERE {build_success_filter('write')}) AS written_bytes"
        ),
        expr(
            f"max_by(size_bytes, timestamp) FILTER (WHERE {build_success_filter('read')}) AS read_bytes"
        ),
        expr(
            "max_by(error, timestamp) FILTER (WHERE operation = 'read') AS read_error"
        ),
    )
    return files.join(access_summary, "path", "left").fillna(False)


def report_run_counters(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the enhancement and harvest jobs, and return the counters each collected while writing its tables.

    `rejected` counts invalid files, and scenes missing a footprint, an area or the band. `skipped` counts inputs that
    were superseded, already rendered, duplicated or over the limit. `pixels` and `tiles` cover only `processed` inputs.
    """
    workspace = Workspace(spark, output_root, settings.layout)
    enhance_images(spark, data_dir, workspace.folder.root, settings)
    harvest_scenes(spark, data_dir, workspace.folder.root, layout=settings.layout)
    common_columns = ["examined", "rejected", "skipped", "processed", "pixels"]
    enhance_report = (
        workspace.table("enhance_report")
        .read()
        .selectExpr("'enhance_images' AS job", *common_columns, "tiles")
    )
    return enhance_report.union(
        workspace.table("harvest_report")
        .read()
        .selectExpr("'harvest_scenes'", *common_columns, "0L")
    )


def _stat_and_read_files(files: Iterator[Row], store: Store) -> Iterator[Row]:
    for file in files:
        store.status(file["path"])
        with suppress(OSError):
            deque(store.chunks(file["path"]), maxlen=0)
        yield file
