"""Build and parse file paths according to the store's naming conventions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    regexp_extract,
    substring,
    substring_index,
)

from tileloom.settings import StoreLayout

# Holds raw uploads. It sits alongside the job folders but is not a job.
UPLOADS_FOLDER = "uploads"


def original_path(layout: StoreLayout, day: str = "run_date") -> Column:
    return format_string(
        "%s/%s/%s_original.%s",
        lit(layout.input_dir),
        _as_string(day),
        "image_id",
        "extension",
    )


def enhanced_path(layout: StoreLayout, day: str = "run_date") -> Column:
    return format_string(
        "%s/%s/%s_enhanced.png", lit(layout.output_dir), _as_string(day), "image_id"
    )


def metadata_path(layout: StoreLayout, day: str = "run_date") -> Column:
    return format_string(
        "%s/%s/%s.json", lit(layout.metadata_dir), _as_string(day), "image_id"
    )


def fallback_path(layout: StoreLayout) -> Column:
    return format_string("%s/%s_enhanced.png", lit(layout.fallback_dir), "image_id")


def upload_path(layout: StoreLayout) -> Column:
    """Build the upload path from the basename of the client's file name, so it stays inside the job's folder."""
    basename = substring_index("filename", "/", -1)
    return concat_ws(
        "/", lit(f"{layout.jobs_dir}/{UPLOADS_FOLDER}"), "job_id", basename
    )


def job_file_path(layout: StoreLayout, filename: str) -> Column:
    return concat_ws("/", lit(layout.jobs_dir), "job_id", lit(filename))


def result_path(layout: StoreLayout) -> Column:
    return job_file_path(layout, "result_enhanced.png")


def mosaic_path(layout: StoreLayout) -> Column:
    return format_string("%s/mosaics/%d.png", lit(layout.output_dir), "mosaic_id")


def scene_image_path(layout: StoreLayout, band: str) -> Column:
    return format_string(
        "%1$s/%2$s/image/%2$s_%3$s.png", lit(layout.scenes_dir), "scene_name", lit(band)
    )


def filter_files_under(listing_df: DataFrame, folder: str) -> DataFrame:
    """Filter the listing to files at any depth under `folder`, adding `name` and the relative `subfolder` path.

    The prefix filter is pushed down to the scan, enabling data skipping when the listing is sorted by path.
    """
    return listing_df.filter(col("path").startswith(f"{folder}/")).selectExpr(
        "*",
        "substring_index(path, '/', -1) AS name",
        f"substring(path, {len(folder) + 2}, length(path) - length(name) - {len(folder) + 2}) AS subfolder",
    )


def filter_image_files(
    listing_df: DataFrame, folder: str, suffix_pattern: str, dated: bool = True
) -> DataFrame:
    """Filter the listing to paths matching `{folder}/{day}/{image_id}{suffix_pattern}`; the suffix is a regex."""
    day_pattern = r"\d{4}-\d\d-\d\d/" if dated else ""
    image_id = regexp_extract(
        "path", rf"(?s)\A{re.escape(folder)}/{day_pattern}(.+){suffix_pattern}\z", 1
    )
    files_df = listing_df.filter(col("path").startswith(f"{folder}/"))
    files_df = files_df.withColumn("image_id", image_id).filter("image_id != ''")
    return (
        files_df.withColumn("day", substring("path", len(folder) + 2, 10))
        if dated
        else files_df
    )


def _as_string(column: str) -> Column:
    return expr(f"string({column})")
