"""DuckDB reference queries for the access-log jobs. Tests compare the job output against them."""

WRITE_ACCESS_LOG = """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS log_date, operation,
       CASE WHEN user_name IS NULL OR user_name = '' THEN 'unknown' ELSE user_name END AS user_name,
       count(*) AS entries, count(*) FILTER (NOT success) AS failures,
       sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes, sum(coalesce(length(error), 0))::BIGINT AS error_chars,
       max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM access_log)
GROUP BY 1, 2, 3
"""

ACCESS_SUMMARY = """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS log_date, operation,
       count(*) AS calls, count(*) FILTER (NOT success) AS failures, failures / calls AS failure_rate,
       count(DISTINCT path) AS paths, coalesce(sum(size_bytes) FILTER (success), 0)::BIGINT AS bytes_moved,
       avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
FROM (SELECT DISTINCT * FROM access_log)
GROUP BY 1, 2
"""

STORE_OUTAGES = """
WITH entries AS (SELECT DISTINCT *, date_trunc('minute', ts) AS clock FROM access_log),
bad AS (
    SELECT clock, count(*) AS calls, count(*) FILTER (NOT success) AS failures
    FROM entries GROUP BY clock HAVING failures * 2 > calls
),
openers AS (
    SELECT clock FROM bad b
    WHERE NOT EXISTS (SELECT 1 FROM bad e WHERE e.clock < b.clock AND e.clock >= b.clock - INTERVAL 5 MINUTE)
),
labelled AS (SELECT *, (SELECT max(o.clock) FROM openers o WHERE o.clock <= bad.clock) AS started_at FROM bad),
lost AS (
    SELECT started_at, count(DISTINCT path) AS paths
    FROM entries f JOIN labelled USING (clock)
    WHERE operation = 'write' AND NOT success AND NOT EXISTS (
        SELECT 1 FROM entries s WHERE s.path = f.path AND s.operation = 'write' AND s.success AND s.ts > f.ts
    )
    GROUP BY started_at
)
SELECT started_at, max(clock) + INTERVAL 1 MINUTE AS ended_at, count(*)::INT AS bad_minutes,
       sum(calls)::BIGINT AS calls, sum(failures)::BIGINT AS failures, coalesce(max(paths), 0) AS lost_writes
FROM labelled LEFT JOIN lost USING (started_at)
GROUP BY started_at HAVING sum(labelled.failures) >= 3
"""

ACCESS_HOT_PATHS = """
SELECT path, count(*) AS calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM access_log GROUP BY path QUALIFY calls >= 0.0015::DOUBLE * total_calls
"""

EXACT_RANGE_REPORT = """
WITH entries AS (SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS log_date FROM access_log)
SELECT last_date, span_days, operation, count(*) AS calls, count(*) FILTER (NOT success) AS failures,
       count(DISTINCT path) AS paths, count(duration_ms) AS timed_calls, quantile_disc(duration_ms, 0.95) AS p95_ms
FROM (SELECT DISTINCT log_date AS last_date, unnest([1, 7, 30]) AS span_days FROM entries)
JOIN entries ON log_date > last_date - span_days AND log_date <= last_date
GROUP BY ALL
"""
