"""Reports on the result store's file listing: stored and missing outputs for each job and run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    substring_index,
    when,
)

from tileloom.functions.json import is_json_object, json_string
from tileloom.functions.paths import (
    UPLOADS_FOLDER,
    enhanced_path,
    filter_files_under,
    filter_image_files,
)
from tileloom.functions.times import utc_date
from tileloom.operators.events import get_latest_events
from tileloom.operators.ranks import rank_top_n
from tileloom.operators.records import parse_records
from tileloom.operators.rows import with_column_evaluated_once
from tileloom.settings import DEFAULT_LAYOUT, StoreLayout
from tileloom.sources.tables import read_table

TILE_STAGES = ("original", "enhanced", "mock")

_TILE_FOLDER = "/tiles"


def list_job_tiles(
    spark: SparkSession, data_dir: str, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the sorted names of each job's stored tile files, or an empty array if it has none."""
    files = _read_job_files(spark, data_dir, layout).filter(
        "in_tiles AND right(name, 4) IN ('.png', '.tif', '.jpg')"
    )
    tile_names = files.groupBy("job_id").agg(
        sort_array(collect_list("name")).alias("names")
    )
    return (
        read_table(spark, data_dir, "job_events")
        .select("job_id")
        .distinct()
        .join(tile_names, "job_id", "left")
        .selectExpr(
            "job_id", "nvl(names, array()) AS tiles", "size(tiles) AS tile_files"
        )
    )


def job_results_overview(
    spark: SparkSession, data_dir: str, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each completed job's reported status, result file and tile counts by stage, for the results page.

    A task can end successfully and still report the status "failed".
    """
    suffixes = {
        "total_tiles": ".png",
        **{f"{stage}_tiles": f"_{stage}.png" for stage in TILE_STAGES},
    }
    counts = [
        expr(f"count_if(in_tiles AND endswith(name, '{suffix}')) AS {col}")
        for col, suffix in suffixes.items()
    ]
    file_stats = (
        _read_job_files(spark, data_dir, layout)
        .filter("endswith(path, '.png')")
        .groupBy("job_id")
        .agg(
            expr(
                "min(name) FILTER (WHERE NOT in_tiles AND startswith(name, 'result')) AS result_file"
            ),
            *counts,
        )
    )
    completed_jobs = (
        get_latest_events(read_table(spark, data_dir, "job_events"), "result")
        .filter("state = 'SUCCESS'")
        .withColumn(
            "report",
            when(is_json_object("result"), from_json("result", "status VARIANT")),
        )
        .select("job_id", json_string("report.status").alias("reported_status"))
    )
    return completed_jobs.join(file_stats, "job_id", "left").fillna(0, list(suffixes))


def tile_stage_pairs(
    spark: SparkSession, data_dir: str, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Pivot each tile's original, enhanced and mock file sizes into one row, and flag unpaired files."""
    pattern = rf"\Atile_(\d{{3}}|[1-9]\d{{3,8}})_({'|'.join(TILE_STAGES)})\.png\z"
    sizes = [
        f"max(size_bytes) FILTER (WHERE endswith(name, '{stage}.png')) AS {stage}_bytes"
        for stage in TILE_STAGES
    ]
    pairing = """CASE WHEN original_bytes IS NOT NULL AND enhanced_bytes IS NOT NULL THEN 'both'
                      WHEN original_bytes IS NOT NULL THEN 'original_only'
                      WHEN enhanced_bytes IS NOT NULL THEN 'enhanced_only' ELSE 'mock_only' END"""
    return (
        _read_job_files(spark, data_dir, layout)
        .filter(f"in_tiles AND name RLIKE r'{pattern}'")
        .groupBy("job_id", expr("int(split_part(name, '_', 2)) AS tile_index"))
        .agg(*map(expr, sizes))
        .filter(f"job_id NOT IN ('', '{UPLOADS_FOLDER}') AND NOT contains(job_id, '/')")
        .withColumn("pairing", expr(pairing))
    )


def recent_jobs(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the `count` jobs with the most recently modified files, newest first."""
    folder_stats = (
        filter_files_under(read_table(spark, data_dir, "stored_files"), layout.jobs_dir)
        .groupBy(substring_index("subfolder", "/", 1).alias("job_id"))
        .agg(
            F.max("modified_at").alias("modified_at"),
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .filter(f"job_id NOT IN ('', '{UPLOADS_FOLDER}')")
    )
    return rank_top_n(
        folder_stats, "place", count, "-unix_micros(modified_at)", "job_id"
    )


def audit_stored_outputs(
    spark: SparkSession, data_dir: str, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Reconcile run records with stored original, enhanced and record files to find missing and orphaned files.

    Returns one row per image id and date, with the verdict "complete", "damaged" or "unreported". Empty files count
    as missing, and records of runs that wrote to the fallback folder are excluded.
    """
    listing = read_table(spark, data_dir, "stored_files")
    file_specs = {
        "original": (layout.input_dir, r"_original\.[^/]*"),
        "enhanced": (layout.output_dir, r"_enhanced\.png"),
        "record": (layout.metadata_dir, r"\.json"),
    }
    file_dfs = [
        filter_image_files(listing, folder, suffix_pattern)
        .selectExpr(
            "image_id",
            "try_cast(day AS DATE) AS run_date",
            f"'{kind}' AS kind",
            "size_bytes",
        )
        .filter("run_date IS NOT NULL")
        for kind, (folder, suffix_pattern) in file_specs.items()
    ]
    reported_runs = (
        parse_records(read_table(spark, data_dir, "run_records"))
        .filter("status = 'ok' AND NOT local_fallback")
        .select("image_id", utc_date("processed_at"), lit("report"), lit(0))
    )
    verdict = """CASE WHEN NOT reported THEN 'unreported'
                      WHEN has_original AND has_enhanced AND has_record THEN 'complete' ELSE 'damaged' END"""
    return (
        reduce(DataFrame.union, [*file_dfs, reported_runs])
        .groupBy("image_id", "run_date")
        .agg(
            *[
                expr(f"bool_or(kind = '{kind}' AND size_bytes > 0) AS has_{kind}")
                for kind in file_specs
            ],
            F.sum("size_bytes").alias("stored_bytes"),
            expr("bool_or(kind = 'report') AS reported"),
        )
        .selectExpr("* EXCEPT (reported)", f"{verdict} AS verdict")
    )


def fallback_backlog(
    spark: SparkSession, data_dir: str, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Determine which results in the fallback folder must still be copied to the main store after an outage.

    `action` is "superseded" if the main store has a result at least as new, "redo" for an empty file, else "copy".
    """
    listing = read_table(spark, data_dir, "stored_files")
    latest_main_outputs = (
        filter_image_files(listing, layout.output_dir, r"_enhanced\.png")
        .filter("size_bytes > 0")
        .groupBy("image_id")
        .agg(F.max("modified_at").alias("main_saved_at"))
    )
    action = "CASE WHEN main_saved_at >= saved_at THEN 'superseded' WHEN size_bytes = 0 THEN 'redo' ELSE 'copy' END"
    return (
        filter_image_files(listing, layout.fallback_dir, r"_enhanced\.png", dated=False)
        .join(latest_main_outputs, "image_id", "left")
        .selectExpr(
            "image_id",
            "size_bytes",
            "modified_at AS saved_at",
            "main_saved_at",
            f"{action} AS action",
        )
        .withColumn("day", utc_date("saved_at"))
        .withColumn(
            "target_path", when(F.col("action") == "copy", enhanced_path(layout, "day"))
        )
        .drop("day")
    )


def _read_job_files(
    spark: SparkSession, data_dir: str, layout: StoreLayout
) -> DataFrame:
    """List files under the jobs directory, adding `job_id` and an `in_tiles` flag for files in a tiles subfolder."""
    files = filter_files_under(
        read_table(spark, data_dir, "stored_files"), layout.jobs_dir
    )
    return with_column_evaluated_once(files, "folder", F.col("subfolder")).selectExpr(
        "*",
        f"endswith(folder, '{_TILE_FOLDER}') AS in_tiles",
        f"if(in_tiles, left(folder, length(folder) - {len(_TILE_FOLDER)}), folder) AS job_id",
    )
