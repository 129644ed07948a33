"""DuckDB reference queries for the file listing jobs. Tests compare each job's output against them."""

from tileloom.plans.jobs_sql import LATEST_EVENTS
from tileloom.plans.records_sql import VALID_RECORDS

JOB_FILES = """
SELECT parts[4] AS job_id, array_to_string(parts[5:-2], '/') AS folder, len(parts) - 5 AS depth, parts[-1] AS name,
       size_bytes, modified_at
FROM (SELECT *, string_split(path, '/') AS parts FROM stored_files WHERE starts_with(path, '/data/processed/'))
WHERE len(parts) >= 5 AND parts[4] != ''
"""

LIST_JOB_TILES = f"""
WITH tile_names AS (
    SELECT job_id, list(name ORDER BY name) AS names FROM ({JOB_FILES})
    WHERE folder = 'tiles' AND right(name, 4) IN ('.png', '.tif', '.jpg') GROUP BY job_id
)
SELECT job_id, coalesce(names, []) AS tiles, coalesce(len(names), 0)::INT AS tile_files
FROM (SELECT DISTINCT job_id FROM job_events) LEFT JOIN tile_names USING (job_id)
"""

JOB_RESULTS_OVERVIEW = f"""
WITH completed AS (
    SELECT job_id, CASE WHEN json_valid(result) THEN result END AS report FROM ({LATEST_EVENTS}) WHERE state = 'SUCCESS'
)
SELECT job_id, CASE WHEN json_type(report, '$.status') = 'VARCHAR' THEN report ->> '$.status' END AS reported_status,
       min(name) FILTER (depth = 0 AND name LIKE 'result%.png') AS result_file,
       count(*) FILTER (folder = 'tiles' AND ends_with(name, '.png')) AS total_tiles,
       count(*) FILTER (folder = 'tiles' AND ends_with(name, '_original.png')) AS original_tiles,
       count(*) FILTER (folder = 'tiles' AND ends_with(name, '_enhanced.png')) AS enhanced_tiles,
       count(*) FILTER (folder = 'tiles' AND ends_with(name, '_mock.png')) AS mock_tiles
FROM completed LEFT JOIN ({JOB_FILES}) USING (job_id)
GROUP BY 1, 2
"""

TILE_STAGE_PAIRS = rf"""
SELECT job_id, split_part(name, '_', 2)::INT AS tile_index,
       max(size_bytes) FILTER (ends_with(name, 'original.png')) AS original_bytes,
       max(size_bytes) FILTER (ends_with(name, 'enhanced.png')) AS enhanced_bytes,
       max(size_bytes) FILTER (ends_with(name, 'mock.png')) AS mock_bytes,
       CASE WHEN original_bytes IS NULL AND enhanced_bytes IS NULL THEN 'mock_only'
            WHEN original_bytes IS NULL THEN 'enhanced_only'
            WHEN enhanced_bytes IS NULL THEN 'original_only' ELSE 'both' END AS pairing
FROM ({JOB_FILES})
WHERE job_id != 'uploads' AND folder = 'tiles'
  AND regexp_full_match(name, 'tile_(\d\d\d|[1-9]\d{{3,8}})_(original|enhanced|mock)\.png')
GROUP BY 1, 2
"""

RECENT_JOBS = f"""
SELECT (row_number() OVER (ORDER BY max(modified_at) DESC, job_id))::INT AS place, job_id,
       max(modified_at) AS modified_at, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
FROM ({JOB_FILES}) WHERE job_id != 'uploads' GROUP BY job_id QUALIFY place <= 5
"""

PICTURE_FILES = r"""
SELECT found.kind, found.day, found.image_id, size_bytes, modified_at
FROM (
    SELECT *, unnest([
        regexp_extract(path, '^/data/(input)/(\d{4}-\d\d-\d\d)/(.+)_original\.[^/]*$', ['kind', 'day', 'image_id']),
        regexp_extract(path, '^/data/(output)/(\d{4}-\d\d-\d\d)/(.+)_enhanced\.png$', ['kind', 'day', 'image_id']),
        regexp_extract(path, '^/data/(metadata)/(\d{4}-\d\d-\d\d)/(.+)\.json$', ['kind', 'day', 'image_id'])
    ]) AS found
    FROM stored_files
) WHERE found.kind != ''
"""

AUDIT_STORED_OUTPUTS = f"""
WITH files AS (SELECT *, try_cast(day AS DATE) AS run_date FROM ({PICTURE_FILES}) WHERE run_date IS NOT NULL),
reports AS (
    SELECT DISTINCT image_id, (processed_at AT TIME ZONE 'UTC')::DATE AS run_date, true AS reported
    FROM ({VALID_RECORDS}) WHERE NOT local_fallback
)
SELECT image_id, run_date,
       count(*) FILTER (kind = 'input' AND size_bytes > 0) > 0 AS has_original,
       count(*) FILTER (kind = 'output' AND size_bytes > 0) > 0 AS has_enhanced,
       count(*) FILTER (kind = 'metadata' AND size_bytes > 0) > 0 AS has_record,
       coalesce(sum(size_bytes), 0)::BIGINT AS stored_bytes,
       CASE WHEN count(reported) = 0 THEN 'unreported'
            WHEN has_original AND has_enhanced AND has_record THEN 'complete' ELSE 'damaged' END AS verdict
FROM files FULL JOIN reports USING (image_id, run_date)
GROUP BY 1, 2
"""

FALLBACK_BACKLOG = rf"""
WITH saved AS (
    SELECT regexp_extract(path, '^/app/data/local_output/(.+)_enhanced\.png$', 1) AS image_id, size_bytes,
           modified_at AS saved_at
    FROM stored_files WHERE image_id != ''
),
main AS (
    SELECT image_id, max(modified_at) AS main_saved_at FROM ({PICTURE_FILES})
    WHERE kind = 'output' AND size_bytes > 0 GROUP BY image_id
)
SELECT *,
       CASE WHEN main_saved_at >= saved_at THEN 'superseded' WHEN size_bytes = 0 THEN 'redo' ELSE 'copy' END AS action,
       CASE WHEN action = 'copy'
            THEN concat('/data/output/', (saved_at AT TIME ZONE 'UTC')::DATE, '/', image_id, '_enhanced.png')
       END AS target_path
FROM saved LEFT JOIN main USING (image_id)
"""
