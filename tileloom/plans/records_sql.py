"""DuckDB reference queries that the tests use to verify the output of the run record jobs."""


def _extract_typed_sql(path: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"


def _extract_text_sql(path: str) -> str:
    return _extract_typed_sql(path, "'VARCHAR'", "VARCHAR")


def _extract_integer_sql(path: str) -> str:
    return _extract_typed_sql(path, "'BIGINT', 'UBIGINT'", "INT")


def _extract_double_sql(path: str) -> str:
    return _extract_typed_sql(path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


LOAD_RUN_RECORDS = rf"""
WITH documents AS (
    SELECT record_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{{]') THEN body END AS doc
    FROM (SELECT DISTINCT * FROM run_records)
),
typed AS (
    SELECT record_id, {_extract_text_sql("image_id")} AS image_id,
           CASE WHEN regexp_matches(doc ->> '$.processed_at_utc', ':\d\d[.\d]*(Z|[+-]\d\d:\d\d)$')
                THEN try_cast(doc ->> '$.processed_at_utc' AS TIMESTAMPTZ) END AS processed_at,
           {_extract_text_sql("model")} AS model, {_extract_integer_sql("original_shape[0]")} AS height,
           {_extract_integer_sql("original_shape[1]")} AS width, {_extract_integer_sql("num_tiles")} AS num_tiles,
           {_extract_double_sql("inference_time_sec")} AS inference_time_sec, {_extract_double_sql("total_time_sec")} AS total_time_sec,
           {_extract_double_sql("metrics.psnr_db")} AS psnr_db, {_extract_double_sql("metrics.ssim")} AS ssim,
           {_extract_text_sql("enhanced_path")} AS enhanced_path, {_extract_text_sql("error")} AS error,
           coalesce({_extract_typed_sql("local_fallback", "'BOOLEAN'", "BOOLEAN")}, false) AS local_fallback
    FROM documents
),
good AS (SELECT * FROM typed WHERE image_id != '' AND processed_at IS NOT NULL)
SELECT record_id, CASE WHEN doc IS NULL THEN 'bad_json' WHEN image_id IS NULL THEN 'incomplete' ELSE 'ok' END AS status,
       good.* EXCLUDE (record_id)
FROM documents LEFT JOIN good USING (record_id)
"""

VALID_RECORDS = f"SELECT * FROM ({LOAD_RUN_RECORDS}) WHERE status = 'ok'"

MERGE_RUN_RECORDS = f"""
SELECT image_id, record_id, processed_at, model, psnr_db, enhanced_path, local_fallback,
       count(*) OVER picture AS runs, min(processed_at) OVER picture AS first_processed_at
FROM ({VALID_RECORDS})
WINDOW picture AS (PARTITION BY image_id)
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY processed_at DESC, record_id DESC) = 1
"""

DAILY_RUN_REPORT = f"""
SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS run_date, coalesce(model, 'unknown') AS model,
       count(*) AS runs, count(*) FILTER (local_fallback) AS fallbacks, count(*) FILTER (isinf(psnr_db)) AS unchanged,
       sum(coalesce(num_tiles, 0))::BIGINT AS tiles,
       sum(num_tiles) FILTER (inference_time_sec IS NOT NULL)
           / greatest(sum(inference_time_sec) FILTER (num_tiles IS NOT NULL), 1e-6) AS tiles_per_sec,
       avg(psnr_db) FILTER (isfinite(psnr_db)) AS mean_psnr_db, avg(ssim) AS mean_ssim
FROM ({VALID_RECORDS})
GROUP BY 1, 2
"""

FIT_RUNTIME_MODEL = f"""
SELECT coalesce(model, 'unknown') AS model, count(*) AS runs,
       CASE WHEN count(DISTINCT num_tiles) > 1 THEN regr_intercept(inference_time_sec, num_tiles) END AS base_seconds,
       CASE WHEN count(DISTINCT num_tiles) > 1 THEN regr_slope(inference_time_sec, num_tiles) END AS seconds_per_tile,
       CASE WHEN count(DISTINCT num_tiles) > 1 AND count(DISTINCT inference_time_sec) > 1
            THEN regr_r2(inference_time_sec, num_tiles) END AS r_squared,
       CASE WHEN seconds_per_tile > 0 THEN (7200 - base_seconds) / seconds_per_tile END AS tiles_at_limit
FROM ({VALID_RECORDS})
WHERE num_tiles > 0 AND inference_time_sec > 0
GROUP BY 1
"""
