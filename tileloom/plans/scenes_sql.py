"""DuckDB reference queries that the tests use to verify the output of the scene catalog jobs."""

SCENE_CATALOG = """
WITH pieces AS (SELECT *, string_split(object_key, '/') AS p FROM scene_objects),
dated AS (SELECT *, try_strptime(array_to_string(p[2:4], '/'), '%Y/%m/%d')::DATE AS acq_date FROM pieces)
SELECT array_to_string(p[1:7], '/') || '/' AS prefix, p[7] AS scene_name, p[1] AS product, p[5] AS mode, p[6] AS pol,
       acq_date, count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified,
       bool_or(p[8:] = ['manifest.safe']) AS has_manifest
FROM dated
WHERE len(p) >= 8 AND NOT list_contains(p[1:7], '') AND year(acq_date) >= 1000
  AND p[2:4] = [year(acq_date), month(acq_date), day(acq_date)]::VARCHAR[]
GROUP BY 1, 2, 3, 4, 5, 6
"""

SCENE_CALENDAR = f"""
WITH catalog AS ({SCENE_CATALOG}),
days AS (
    SELECT *, DATE '2025-09-08' + unnest(range(DATE '2025-10-24' - DATE '2025-09-08' + 1))::INT AS acq_date
    FROM (SELECT DISTINCT product, mode, pol FROM catalog)
)
SELECT acq_date, product, mode, pol, count(prefix) AS scenes, count(*) FILTER (has_manifest) AS with_manifest,
       coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes
FROM days LEFT JOIN catalog USING (acq_date, product, mode, pol)
GROUP BY 1, 2, 3, 4
"""
