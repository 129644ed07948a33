"""Upload service: ingest uploaded files and process each one with its own settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    isnull,
    length,
    lower,
    regexp_extract,
    sha2,
    struct,
    when,
)

from tileloom.functions import paths
from tileloom.functions.json import is_json_object, json_boolean, json_int
from tileloom.operators.enhancer import Enhancer
from tileloom.operators.inspection import inspect_files
from tileloom.operators.pictures import (
    split_pictures_into_tiles,
    readable_formats,
    with_headers,
)
from tileloom.operators.records import as_json
from tileloom.operators.rows import (
    deduplicate_large_rows,
    first_row_per_key,
    spread,
    with_column_evaluated_once,
    anti_join_keys,
)
from tileloom.session import checkpoint, scratch_folder
from tileloom.settings import BLENDING_MODES, DEFAULT_SETTINGS, Settings
from tileloom.sinks.files import write_files
from tileloom.sources.tables import read_table
from tileloom.store import Store
from tileloom.workspace import Workspace

PARAMS_SCHEMA = "tile_size VARIANT, overlap VARIANT, blending VARIANT, use_mock VARIANT"

_JOB_SETTINGS = ["tile_size", "overlap", "blending", "use_mock"]


def accept_uploads(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate each upload's filename and parameters, store the raw file under its job and enqueue the job once.

    Returns one row per job; queued jobs include their store path and the file's SHA-256. Also writes the
    `job_queue` and `refused_uploads` tables.
    """
    return enqueue_uploads(
        read_table(spark, data_dir, "uploads"),
        Workspace(spark, output_root, settings.layout),
        settings,
    )


def resolve_upload_params(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each queued upload's effective settings and flag whether they are valid for tiling.

    Missing keys, null values and unknown blending modes fall back to the defaults. `use_mock` enables the filter.
    """
    jobs_df = first_row_per_key(read_table(spark, data_dir, "uploads"), ["job_id"])
    queued_df = validate_uploads(jobs_df, settings).filter("status = 'queued'")
    return with_effective_settings(queued_df, settings).select(
        "job_id", *_JOB_SETTINGS, "usable"
    )


def cut_tiles_ragged(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split each upload into tiles using its own tile size and overlap, with partial tiles at the edges.

    Writes the tiles to the `upload_tiles` table. Jobs with invalid settings or an unreadable file produce no tiles.
    """
    uploads_df = read_table(spark, data_dir, "uploads")
    with scratch_folder(spark) as scratch:
        _inspect_uploads(uploads_df, settings, scratch)
        tiles_df = split_pictures_into_tiles(
            _get_processable_uploads(uploads_df, settings), "job_id", "ragged", scratch
        )
        return (
            Workspace(spark, output_root)
            .publish("upload_tiles", tiles_df)
            .drop("pixels")
        )


def process_uploads(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the queued jobs, storing each job's tiles before and after filtering, its blended result and its metadata.

    Returns one row per queued job, "completed" or "failed" with its `error`, and upserts it into `job_outcomes`.
    Without `use_mock`, tiles pass through unchanged and the result equals the upload.
    """
    workspace = Workspace(spark, output_root, settings.layout)
    outcomes_df = process_valid_uploads(
        read_table(spark, data_dir, "uploads"), workspace, settings
    )
    workspace.table("job_outcomes").upsert(outcomes_df, ["job_id"])
    return outcomes_df


def validate_uploads(uploads_df: DataFrame, settings: Settings) -> DataFrame:
    """Add a `status` column: "bad_format", "bad_params" or "queued". File content is not validated."""
    extension = regexp_extract(lower("filename"), r"\.([^.]*)\z", 1)
    status = (
        when(~extension.isin(*settings.formats), "bad_format")
        .when(expr("params != ''") & ~is_json_object("params"), "bad_params")
        .otherwise("queued")
    )
    return with_column_evaluated_once(uploads_df, "status", status)


def with_effective_settings(validated_df: DataFrame, defaults: Settings) -> DataFrame:
    """Override the defaults with each job's parameters. Non-integer values of numeric settings become null."""
    int_columns = [
        when(isnull(f"written.{name}"), getattr(defaults, name))
        .when(col(f"written.{name}").rlike(r"\A-?\d+\z"), json_int(f"given.{name}"))
        .alias(name)
        for name in ("tile_size", "overlap")
    ]
    blending = col("written.blending")
    effective_settings = struct(
        *int_columns,
        when(blending.isin(*BLENDING_MODES), blending)
        .otherwise(defaults.blending)
        .alias("blending"),
        (json_boolean("given.use_mock") & (col("written.use_mock") == "true"))
        .eqNullSafe(True)
        .alias("use_mock"),
    )
    # Some values, such as objects with duplicate keys, do not parse as VARIANT. Also parse as STRING to detect them.
    schemas = {
        "given": PARAMS_SCHEMA,
        "written": PARAMS_SCHEMA.replace("VARIANT", "STRING"),
    }
    parsed_params = struct(
        *(from_json("params", schema).alias(name) for name, schema in schemas.items())
    )
    jobs_df = validated_df.select("*", inline(array(parsed_params)))
    return (
        with_column_evaluated_once(jobs_df, "effective", effective_settings)
        .selectExpr("* EXCEPT (given, written, effective)", "effective.*")
        .withColumn("usable", expr("(overlap >= 0 AND overlap < tile_size) IS TRUE"))
    )


def accept_and_process(
    uploads_df: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Enqueue and process uploads. Rejected uploads are returned as "refused", with the reason in `error`."""
    rejected_df = enqueue_uploads(uploads_df, workspace, settings).filter(
        "status != 'queued'"
    )
    processed_df = process_valid_uploads(
        anti_join_keys(uploads_df, rejected_df.select("job_id")), workspace, settings
    )
    rejected_df = rejected_df.selectExpr(
        "job_id", "'refused' AS status", "status AS error"
    )
    return processed_df.unionByName(rejected_df, allowMissingColumns=True)


def enqueue_uploads(
    uploads_df: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Validate, store and enqueue uploads. An upload whose write fails gets the status "store_error"."""
    is_queued = col("status") == "queued"
    prepared_df = validate_uploads(
        deduplicate_large_rows(uploads_df, "job_id"), settings
    ).withColumns(
        {
            "size_bytes": length("content").cast("bigint"),
            "stored_path": when(is_queued, paths.upload_path(settings.layout)),
            "file_sha256": when(is_queued, sha2("content", 256)),
            "content": when(is_queued, col("content")),
        }
    )
    jobs_df = checkpoint(
        write_files(prepared_df, workspace.store, {"stored_path": "content"})
    )
    jobs_df = jobs_df.withColumn(
        "status", expr("if(store_error IS NULL, status, 'store_error')")
    )

    queued_df = jobs_df.filter(is_queued).select(
        "job_id", "stored_path", "filename", "params", "uploaded_at"
    )
    workspace.table("job_queue").upsert(queued_df, ["job_id"])
    rejected_df = jobs_df.filter(~is_queued).selectExpr(
        "job_id", "filename", "params", "status AS reason", "store_error"
    )
    workspace.table("refused_uploads").upsert(rejected_df, ["job_id"])
    return jobs_df.select(
        "job_id", "status", "size_bytes", "stored_path", "file_sha256"
    )


def process_valid_uploads(
    uploads_df: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Process the uploads that pass validation. A failed job's `error` is "settings", "unreadable" or "storage"."""
    layout = settings.layout
    images_df = (
        _get_processable_uploads(uploads_df, settings)
        .select("job_id", "filename", "content", "height", "width", *_JOB_SETTINGS)
        .withColumns(
            {
                "use_model": col("use_mock"),
                "tile_folder": paths.job_file_path(layout, "tiles"),
            }
        )
    )
    metadata_expr = """struct(job_id, filename, array(height, width, 3) AS original_shape,
                       array(height, width, 3) AS output_shape, num_tiles AS tiles_count,
                       struct(tile_size, overlap, blending, use_mock) AS config)"""
    error_expr = """CASE WHEN NOT usable THEN 'settings' WHEN result IS NULL THEN 'unreadable'
                    WHEN store_error IS NOT NULL OR unsaved_tiles > 0 THEN 'storage' END"""
    with scratch_folder(workspace.spark) as scratch:
        inspected_df = _inspect_uploads(uploads_df, settings, scratch)
        enhancer = Enhancer(
            replace(settings, edge="ragged"), scratch, tile_store=workspace.store
        )
        results_df = enhancer.apply(
            images_df, "job_id", sizes=inspected_df.filter("workable")
        ).select(
            "job_id",
            "enhanced",
            "unsaved_tiles",
            expr("struct(height, width, num_tiles AS tiles_count, sha256) AS result"),
            as_json(expr(metadata_expr)).alias("record"),
            paths.result_path(layout).alias("result_path"),
            paths.job_file_path(layout, "metadata.json").alias("record_path"),
        )
        written_df = write_files(
            results_df,
            workspace.store,
            {"result_path": "enhanced", "record_path": "record"},
        )
        outcomes_df = (
            inspected_df.select("job_id", "usable")
            .distinct()
            .join(written_df.hint("shuffle_hash"), "job_id", "left")
            .selectExpr(
                "job_id",
                f"{error_expr} AS error",
                "if(error IS NULL, result, NULL) AS result",
            )
            .selectExpr(
                "job_id",
                "if(error IS NULL, 'completed', 'failed') AS status",
                "error",
                "result.*",
            )
        )
        return checkpoint(outcomes_df)


def _prepare_uploads(uploads_df: DataFrame, settings: Settings) -> DataFrame:
    """Return queued uploads with settings and headers. `workable` rows can be tiled if they decode, at any size."""
    readable_expr = (
        f"container IN {readable_formats(settings)} AND height > 0 AND width > 0"
    )
    jobs_df = with_effective_settings(
        validate_uploads(uploads_df, settings).filter("status = 'queued'"), settings
    )
    return with_headers(jobs_df).withColumn(
        "workable", expr(f"(usable AND {readable_expr}) IS TRUE")
    )


def _inspect_uploads(
    uploads_df: DataFrame, settings: Settings, scratch: Store
) -> DataFrame:
    """Return one metadata row per queued upload, including duplicates."""
    columns = [
        "job_id",
        "usable",
        "workable",
        "height",
        "width",
        *_JOB_SETTINGS,
        "content",
    ]
    return inspect_files(
        _prepare_uploads(uploads_df, settings).select(columns), scratch, "workable"
    ).drop("corrupt")


def _get_processable_uploads(uploads_df: DataFrame, settings: Settings) -> DataFrame:
    return _prepare_uploads(
        spread(deduplicate_large_rows(uploads_df, "job_id"), "job_id", scan=uploads_df),
        settings,
    ).filter("workable")
