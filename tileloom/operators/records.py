"""Serialize and parse the JSON run record that describes one run on one image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, replace, struct, to_json, when

from tileloom.functions.json import (
    is_json_object,
    json_boolean,
    json_timestamp,
    json_int,
    json_number,
    json_string,
)
from tileloom.functions.times import iso_utc
from tileloom.operators.rows import first_row_per_key, with_column_evaluated_once
from tileloom.settings import ModelSettings

RECORD_SCHEMA = """
    image_id VARIANT, processed_at_utc VARIANT, model VARIANT, original_shape ARRAY<VARIANT>, num_tiles VARIANT,
    inference_time_sec VARIANT, total_time_sec VARIANT, metrics STRUCT<psnr_db: VARIANT, ssim: VARIANT>,
    enhanced_path VARIANT, error VARIANT, local_fallback VARIANT"""


def build_run_record(model: ModelSettings) -> Column:
    """Build the run record struct from `Enhancer.apply` output plus its three paths, `error` and `local_fallback`."""
    return struct(
        *("image_id", "file_id", "original_path", "enhanced_path", "metadata_path"),
        *(
            expr(f"array(height, width, 3) AS {name}_shape")
            for name in ("original", "enhanced")
        ),
        *("tile_size", "overlap", "blending", "num_tiles"),
        expr("round(model_seconds, 3) AS inference_time_sec"),
        expr("round(total_seconds, 3) AS total_time_sec"),
        lit(
            model.network if model.name == "onnx" and model.network else model.name
        ).alias("model"),
        lit(model.name == "filter").alias("use_mock"),
        expr("struct(psnr_db, ssim) AS metrics"),
        iso_utc("arrived_at").alias("arrived_at_utc"),
        iso_utc("current_timestamp()").alias("processed_at_utc"),
        *("sha256", "error", "local_fallback"),
    )


def as_json(record: Column) -> Column:
    """Serialize a record to valid JSON, keeping null fields. Infinite PSNR becomes 1e999, which parses as infinity."""
    json_text = to_json(record, {"ignoreNullFields": "false", "pretty": "true"})
    return replace(json_text, lit('"psnr_db" : "Infinity"'), lit('"psnr_db" : 1e999'))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into one typed row per `record_id`, with a `status` of "ok", "incomplete" or "bad_json".

    The typed columns are null unless the status is "ok"; `rejected_body` is null if it is. Parsing runs
    before deduplication to avoid shuffling the bodies of valid records.
    """
    json_fields = from_json("body", RECORD_SCHEMA, {"allowNonNumericNumbers": "true"})
    parsed = with_column_evaluated_once(
        records, "json", when(is_json_object("body", allow_infinity=True), json_fields)
    )
    typed_fields = struct(
        json_string("json.image_id").alias("image_id"),
        json_timestamp("json.processed_at_utc").alias("processed_at"),
        json_string("json.model").alias("model"),
        json_int("get(json.original_shape, 0)").alias("height"),
        json_int("get(json.original_shape, 1)").alias("width"),
        json_int("json.num_tiles").alias("num_tiles"),
        json_number("json.inference_time_sec").alias("inference_time_sec"),
        json_number("json.total_time_sec").alias("total_time_sec"),
        json_number("json.metrics.psnr_db").alias("psnr_db"),
        json_number("json.metrics.ssim").alias("ssim"),
        json_string("json.enhanced_path").alias("enhanced_path"),
        json_string("json.error").alias("error"),
        json_boolean("json.local_fallback").eqNullSafe(True).alias("local_fallback"),
    )
    status_sql = """CASE WHEN json IS NULL THEN 'bad_json'
                     WHEN typed.image_id != '' AND typed.processed_at IS NOT NULL THEN 'ok' ELSE 'incomplete' END"""
    validated = with_column_evaluated_once(parsed, "typed", typed_fields).selectExpr(
        "record_id",
        "received_at",
        f"{status_sql} AS status",
        "if(status = 'ok', typed, NULL) AS record",
        "if(status = 'ok', NULL, body) AS rejected_body",
    )
    return first_row_per_key(
        validated.select(
            "record_id", "status", "record.*", "received_at", "rejected_body"
        ),
        ["record_id"],
    )
