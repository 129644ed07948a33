"""The image enhancement job and its variants: validate, tile, enhance, blend, score and store images in bulk."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    format_string,
    from_json,
    lit,
)

from tileloom.functions import paths
from tileloom.functions.headers import file_extension
from tileloom.functions.times import utc_date
from tileloom.kernels import tiff
from tileloom.kernels.decoding import read_geo_fields
from tileloom.operators.counters import Counters, with_skipped_count
from tileloom.operators.enhancer import Enhancer
from tileloom.operators.inspection import inspect_files
from tileloom.operators.pictures import (
    validate_headers,
    verify_written_files,
    inspect_valid_files,
)
from tileloom.operators.records import as_json, build_run_record
from tileloom.operators.rows import (
    Row,
    broadcast_if_small,
    map_rows,
    flag_candidate_keys,
    first_row_per_key,
    find_duplicate_keys,
    spread,
    anti_join_keys,
)
from tileloom.plans.pictures import REJECT_COLUMNS
from tileloom.session import checkpoint, single_row_df, scratch_folder
from tileloom.settings import DEFAULT_SETTINGS, ModelSettings, Settings, StoreLayout
from tileloom.sinks.files import write_files
from tileloom.sources.models import stage_network_file
from tileloom.sources.tables import read_table
from tileloom.store import Store
from tileloom.workspace import Workspace

RUN_KEY = ["image_id", "run_date"]
DEFAULT_NETWORK = "relief_base"

# Output files per image, in write order. The record is written last and acts as a commit marker for the other two.
_OUTPUT_FILE_KINDS = {
    "original_path": "original",
    "enhanced_path": "enhanced",
    "metadata_path": "record",
}
_TILING_COLUMNS = ["height", "width", "tile_size", "overlap", "blending"]
_METRIC_COLUMNS = ["psnr_db", "ssim", "sha256"]
_RESULT_COLUMNS = [
    *RUN_KEY,
    "file_id",
    "height",
    "width",
    "num_tiles",
    *_METRIC_COLUMNS,
    *_OUTPUT_FILE_KINDS,
]
_NETWORK_BATCH_SIZE = 8

# The GeoTIFF key that identifies a projected coordinate reference system (CRS).
_PROJECTED_CRS_KEY = 3072


def enhance_images(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enhance the latest valid file per image id and day, and store the original, result and metadata record.

    Returns one row per image id and UTC arrival date, with PSNR and SSIM between original and result, the SHA-256
    of the result's RGB bytes, and the three store paths. Also writes the tables `picture_records`,
    `rejected_files` and `enhance_report`, which holds the run's counters and inference throughput in tiles per second.
    """
    workspace = Workspace(spark, output_root, settings.layout)
    return enhance_files(
        read_table(spark, data_dir, "image_files"), workspace, settings
    ).select(_RESULT_COLUMNS)


def enhance_archive_files(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the enhancement job on supplier archives, which contain full-size images in many encodings."""
    workspace = Workspace(spark, output_root, settings.layout)
    return enhance_files(
        read_table(spark, data_dir, "archive_files"), workspace, settings
    ).select(_RESULT_COLUMNS)


def enhance_images_pretrained(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the enhancement job with a pretrained neural network instead of the filter.

    The network is loaded once per worker and run on batches. The `model.network` setting selects it from the
    `model_files` table and is saved as the model name in the records. An unknown name raises an error.
    """
    network = settings.model.network or DEFAULT_NETWORK
    model_path = stage_network_file(spark, data_dir, network)
    model = ModelSettings(
        "onnx", model_path, settings.model.device, _NETWORK_BATCH_SIZE, network
    )
    return enhance_images(spark, data_dir, output_root, replace(settings, model=model))


def enhance_files(
    files: DataFrame, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enhance any DataFrame of image files. Invalid files are rejected without failing the job."""
    with inspected_files(_with_run_date(files), settings) as inspection:
        return _enhance_and_record(inspection, inspection.winners(), workspace)


def enhance_images_resume(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resume the enhancement job, skipping images whose three output files are listed as non-empty and up to date.

    A file is up to date if it was modified at or after the image's arrival. `action` is "skipped" with three such
    files, "new" with none and "redone" otherwise; skipped images have no `sha256`.

    Images completed by an interrupted attempt under the same `output_root` are not reprocessed, provided that all
    three output files still exist and are non-empty and up to date. Their rows in `picture_records` are restored
    from their metadata records.
    """
    workspace = Workspace(spark, output_root, settings.layout)
    files = _with_run_date(read_table(spark, data_dir, "image_files"))
    output_counts = checkpoint(
        _with_store_paths(
            files.withColumn("extension", file_extension("path")), settings.layout
        )
        .select(
            *RUN_KEY,
            "file_id",
            "arrived_at",
            explode(array(*_OUTPUT_FILE_KINDS)).alias("path"),
        )
        .join(read_table(spark, data_dir, "stored_files"), "path")
        .filter("size_bytes > 0 AND modified_at >= arrived_at")
        .groupBy(*RUN_KEY, "file_id")
        .agg(expr("int(count(*)) AS files_present"))
    )
    all_listed = f"files_present = {len(_OUTPUT_FILE_KINDS)}"
    with inspected_files(
        files, settings, output_counts.filter(all_listed)
    ) as inspection:
        pictures = (
            inspection.winners()
            .join(output_counts.drop(*RUN_KEY), "file_id", "left")
            .fillna({"files_present": 0})
        )
        pictures = checkpoint(
            map_rows(
                pictures,
                partial(_attach_finished_records, store=workspace.store),
                "finished STRING",
            )
        )
        results = _enhance_and_record(
            inspection,
            pictures.filter(f"NOT {all_listed} AND finished IS NULL"),
            workspace,
        )

    pictures = pictures.withColumn(
        "finished", from_json("finished", results.schema["record"].dataType)
    )
    restored_records = pictures.filter("finished IS NOT NULL").select(
        "run_date", "finished.*"
    )
    workspace.table("picture_records").upsert(restored_records, RUN_KEY)
    outcomes = pictures.join(
        results.select("file_id", "sha256"), "file_id", "left"
    ).selectExpr(
        *RUN_KEY,
        "file_id",
        "files_present",
        f"CASE WHEN {all_listed} THEN 'skipped' WHEN files_present = 0 THEN 'new' ELSE 'redone' END AS action",
        f"if({all_listed}, NULL, nvl(sha256, finished.sha256)) AS sha256",
    )
    return outcomes.filter(f"{all_listed} OR sha256 IS NOT NULL")


def enhance_images_store_fallback(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the enhancement job during an outage, treating paths with a failed write in the access log as unwritable.

    Affected results go to the fallback folder and keep their metrics, as they do after a real write failure.
    """
    workspace = Workspace(spark, output_root, settings.layout)
    failed_writes = read_table(spark, data_dir, "access_log").filter(
        "operation = 'write' AND NOT success"
    )
    with inspected_files(
        _with_run_date(read_table(spark, data_dir, "image_files")), settings
    ) as inspection:
        pictures = inspection.winners()
        blocked_paths = checkpoint(
            pictures.select(
                "file_id", explode(array(*_OUTPUT_FILE_KINDS)).alias("path")
            )
            .join(failed_writes.select("path").distinct(), "path", "left_semi")
            .groupBy("file_id")
            .agg(collect_list("path").alias("blocked_paths"))
        )
        inspection = replace(
            inspection,
            files=inspection.files.join(
                broadcast_if_small(blocked_paths), "file_id", "left"
            ),
        )
        results = _enhance_and_record(inspection, pictures, workspace)
    return results.select(
        *RUN_KEY,
        "local_fallback",
        "failed_path",
        "enhanced_path",
        "error",
        *_METRIC_COLUMNS,
    )


def enhance_georeferenced_images(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enhance georeferenced TIFF images and store them as TIFF, preserving their GeoTIFF tags.

    The returned bounds are computed by reading the stored files back.
    """
    workspace = Workspace(spark, output_root, settings.layout)
    files = read_table(spark, data_dir, "image_files")
    geotiffs = validate_headers(files, settings).filter(
        "verdict = 'valid' AND georeferenced"
    )
    tagged = map_rows(
        spread(geotiffs.select("file_id", "content", *_TILING_COLUMNS), "file_id"),
        _with_map_tags,
        "tags STRING",
    )
    path = format_string(
        "%s/georeferenced/%d.tif", lit(settings.layout.output_dir), "file_id"
    ).alias("path")
    geo_schema = "scale ARRAY<DOUBLE>, tie ARRAY<DOUBLE>, crs_code INT"
    with scratch_folder(spark) as scratch:
        inspect_files(geotiffs.select("content"), scratch)
        enhancer = Enhancer(
            settings,
            scratch,
            lambda row: partial(tiff.encode, extra=json.loads(row["tags"])),
        )
        enhanced = enhancer.apply(tagged, "file_id", sizes=geotiffs)
        written = write_files(
            enhanced.select("file_id", "enhanced", path),
            workspace.store,
            {"path": "enhanced"},
        )
        results = verify_written_files(
            written, workspace.store, "path", _read_georeference, geo_schema
        ).selectExpr(
            "file_id",
            "height",
            "width",
            "sha256",
            "get(tie, 3) - get(tie, 0) * get(scale, 0) AS west",
            "west + width * get(scale, 0) AS east",
            "get(tie, 4) + get(tie, 1) * get(scale, 1) AS north",
            "north - height * get(scale, 1) AS south",
            "crs_code",
        )
        return workspace.publish("georeferenced_pictures", results)


@dataclass(frozen=True)
class Inspection:
    """Image files with their header validation results. `verdicts` holds the same rows, materialized without content."""

    files: DataFrame
    verdicts: DataFrame
    settings: Settings
    scratch: Store

    def winners(self) -> DataFrame:
        """Return the latest file per `RUN_KEY` that has not failed validation so far, with its store paths."""
        latest = first_row_per_key(
            self.verdicts.filter("verdict = 'valid'"),
            RUN_KEY,
            "arrived_at DESC, file_id DESC",
        )
        return _with_store_paths(checkpoint(latest), self.settings.layout)

    def enhance(self, pictures: DataFrame, workspace: Workspace) -> DataFrame:
        """Enhance a subset of `winners()`, write the outputs, and return one row with a `record` per decodable image.

        The few unselected files are filtered out at read time, which avoids joining the files with the selection.
        """
        candidate_ids = self.verdicts.filter("verdict IN ('valid', 'corrupt')").select(
            "file_id"
        )
        excluded_ids = checkpoint(candidate_ids.join(pictures, "file_id", "left_anti"))
        selected = _with_store_paths(
            anti_join_keys(self.files.filter("verdict = 'valid'"), excluded_ids),
            self.settings.layout,
        )
        enhancer = Enhancer(self.settings, self.scratch, keep_original=True)
        enhanced = enhancer.apply(
            selected.drop("path", "verdict", "extension"), "file_id", sizes=pictures
        )
        model_error = expr(
            "if(failed_tiles > 0, concat('the model failed on ', failed_tiles, ' tiles'), NULL)"
        )
        enhanced = enhanced.withColumns(
            {"error": model_error, "local_fallback": lit(False)}
        )
        enhanced = enhanced.withColumn(
            "record", as_json(build_run_record(self.settings.model))
        )
        results = checkpoint(
            write_files(
                enhanced, workspace.store, _OUTPUT_FILE_KINDS, keep_unsaved=["enhanced"]
            )
        )
        if results.filter("failed_path IS NOT NULL").count():
            results = _write_to_fallback(results, workspace, self.settings.layout)
        return results.drop("enhanced").withColumn(
            "record", build_run_record(self.settings.model)
        )

    def rejects(
        self, pictures: DataFrame, results: DataFrame, counters: Counters | None = None
    ) -> DataFrame:
        """Return the files that failed validation and the images for which `enhance` produced no result."""
        corrupt = pictures.join(results, "file_id", "left_anti").withColumn(
            "verdict", lit("corrupt")
        )
        initial_verdicts = self.verdicts.select(
            *REJECT_COLUMNS, lit(True).alias("first_look")
        )
        all_verdicts = initial_verdicts.union(
            corrupt.select(*REJECT_COLUMNS, lit(False))
        )
        if counters:
            all_verdicts = counters.watch(
                all_verdicts,
                examined="count_if(first_look)",
                rejected="count_if(verdict != 'valid')",
            )
        return all_verdicts.filter("verdict != 'valid'").select(REJECT_COLUMNS)


@contextmanager
def inspected_files(
    files: DataFrame, settings: Settings, doubtful: DataFrame | None = None
) -> Iterator[Inspection]:
    """Validate files that have a `run_date` and yield an `Inspection` for enhancing them inside the `with` block.

    A corrupt file must not supersede an earlier valid one, so files whose `RUN_KEY` is duplicated or appears in
    `doubtful` are fully verified up front. All other files are decoded only once, during enhancement.
    """
    keys_to_verify = find_duplicate_keys(files, RUN_KEY)
    if doubtful is not None:
        keys_to_verify = keys_to_verify.union(doubtful.select(RUN_KEY))
    validated = validate_headers(spread(files, "file_id"), settings)
    validated = validated.select(
        *REJECT_COLUMNS, "run_date", "extension", *_TILING_COLUMNS, "content"
    )
    with scratch_folder(files.sparkSession) as scratch:
        verdicts = inspect_valid_files(
            flag_candidate_keys(validated, keys_to_verify, "contested"),
            scratch,
            verified="contested",
        )
        yield Inspection(validated, verdicts.drop("contested"), settings, scratch)


def _with_run_date(files: DataFrame) -> DataFrame:
    return files.withColumn("run_date", utc_date("arrived_at"))


def _with_store_paths(pictures: DataFrame, layout: StoreLayout) -> DataFrame:
    path_builders = (paths.original_path, paths.enhanced_path, paths.metadata_path)
    return pictures.withColumns(
        {
            name: build(layout)
            for name, build in zip(_OUTPUT_FILE_KINDS, path_builders, strict=True)
        }
    )


def _write_to_fallback(
    results: DataFrame, workspace: Workspace, layout: StoreLayout
) -> DataFrame:
    """Save results whose write failed to the fallback folder, and update their paths and errors.

    The folder holds one file per image id, so only the latest image is written.
    """
    failed = results.filter("failed_path IS NOT NULL").withColumn(
        "enhanced_path", paths.fallback_path(layout)
    )
    latest = first_row_per_key(failed, ["image_id"], "arrived_at DESC").select(
        "file_id", "enhanced_path", "enhanced"
    )
    fallback_writes = write_files(
        latest, workspace.store, {"enhanced_path": "enhanced"}
    )
    fallback_writes = checkpoint(
        fallback_writes.selectExpr("file_id", "store_error AS rescue_error")
    )
    overrides = {
        "local_fallback": "true",
        "error": "concat_ws('; the fallback failed too: ', store_error, rescue_error)",
        "original_path": "nullif(original_path, failed_path)",
        "enhanced_path": "if(rescue_error IS NULL, enhanced_path, NULL)",
        "metadata_path": "string(NULL)",
    }
    updated = failed.join(fallback_writes, "file_id", "left")
    updated = updated.selectExpr(
        *[f"{overrides.get(name, name)} AS {name}" for name in results.columns]
    )
    return results.filter("failed_path IS NULL").union(updated)


def _enhance_and_record(
    inspection: Inspection, pictures: DataFrame, workspace: Workspace
) -> DataFrame:
    results = inspection.enhance(pictures, workspace)
    counters = Counters()
    workspace.table("rejected_files").replace(
        inspection.rejects(pictures, results, counters)
    )
    sum_exprs = {
        "pixels": "sum(bigint(height) * width)",
        "tiles": "sum(num_tiles)",
        "seconds": "sum(model_seconds)",
    }
    records = counters.watch(results, processed="count(*)", **sum_exprs).select(
        "run_date", "record.*"
    )
    workspace.table("picture_records").upsert(records, RUN_KEY)

    totals = with_skipped_count(counters.totals())
    seconds = float(totals.pop("seconds"))
    throughput = {
        "inference_seconds": seconds,
        "tiles_per_second": totals["tiles"] / max(seconds, 1e-6),
    }
    workspace.table("enhance_report").replace(
        single_row_df(workspace.spark, **totals, **throughput)
    )
    return results


def _attach_finished_records(pictures: Iterator[Row], store: Store) -> Iterator[Row]:
    """Set `finished` to the stored record if its `file_id` matches and all three outputs are non-empty and up to date."""
    for row in pictures:
        statuses = (
            store.status(row[path_column])
            for path_column in reversed(_OUTPUT_FILE_KINDS)
        )
        if all(
            status and status.size and status.mtime >= row["arrived_at"]
            for status in statuses
        ):
            record = store.read(row["metadata_path"]).decode(errors="replace")
            row["finished"] = (
                record if _record_matches_file(record, row["file_id"]) else None
            )
        yield row


def _record_matches_file(record: str, file_id: int) -> bool:
    try:
        return json.loads(record)["file_id"] == file_id
    except (ValueError, LookupError, TypeError):
        return False


def _with_map_tags(files: Iterator[Row]) -> Iterator[Row]:
    for row in files:
        yield {**row, "tags": json.dumps(read_geo_fields(row["content"]))}


def _read_georeference(content: bytes) -> Row:
    tags = {tag: values for tag, _, values in read_geo_fields(content)}
    geo_keys = tags.get(tiff.KEY_DIRECTORY, ())
    inline_values = {
        geo_keys[i]: geo_keys[i + 3]
        for i in range(4, len(geo_keys) - 3, 4)
        if geo_keys[i + 1] == 0
    }
    return {
        "scale": tags.get(tiff.PIXEL_SCALE),
        "tie": tags.get(tiff.TIE_POINT),
        "crs_code": inline_values.get(_PROJECTED_CRS_KEY),
    }
