"""DuckDB reference queries used in tests: the expected contents of each service's table after all input arrives."""

from tileloom.plans.jobs_sql import (
    EXPIRE_JOB_RESULTS,
    JOB_STATUS,
    LATEST_EVENTS,
    OVERDUE_JOBS,
)

JOB_STATUS_STREAM = f"""
SELECT job_id, event_id, state, state_at, first_seen_at, status
FROM ({JOB_STATUS})
JOIN (SELECT job_id, event_id FROM ({LATEST_EVENTS})) USING (job_id)
JOIN (SELECT job_id, min(ts) AS first_seen_at FROM job_events GROUP BY job_id) USING (job_id)
"""

JOB_TIMEOUT_STREAM = f"""
SELECT event_id, job_id, started_at, started_at + INTERVAL 7200 SECOND AS deadline, ended_at IS NULL AS still_open
FROM ({OVERDUE_JOBS})
"""

LIVE_RESULTS_STREAM = (
    f"SELECT * EXCLUDE (expired) FROM ({EXPIRE_JOB_RESULTS}) WHERE NOT expired"
)

UPLOAD_TURNAROUND_STREAM = """
SELECT u.job_id, uploaded_at, state AS end_state, ts AS ended_at,
       (epoch_us(ts) - epoch_us(uploaded_at)) / 1e6 AS seconds
FROM uploads u
LEFT JOIN job_events e
  ON e.job_id = u.job_id AND state IN ('SUCCESS', 'FAILURE', 'REVOKED')
 AND ts BETWEEN uploaded_at AND uploaded_at + INTERVAL 3 HOUR
QUALIFY row_number() OVER (PARTITION BY u.job_id ORDER BY ts, event_id) = 1
"""

ACCESS_TOTALS_STREAM = """
SELECT operation, count(*) AS calls, count(*) FILTER (NOT success) AS failures,
       coalesce(sum(size_bytes) FILTER (success), 0)::BIGINT AS bytes_moved, avg(duration_ms) AS mean_ms,
       max(ts) AS last_ts
FROM access_log GROUP BY operation
"""

ACCESS_WINDOWS_STREAM = """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, operation,
       count(*) AS calls, count(*) FILTER (NOT success) AS failures,
       coalesce(sum(size_bytes) FILTER (success), 0)::BIGINT AS bytes_moved, max(duration_ms) AS max_ms
FROM (SELECT DISTINCT * FROM access_log WHERE flushed_at <= ts + INTERVAL 1 HOUR)
GROUP BY 1, 2
"""

OPEN_RUNS_STREAM = """
SELECT DISTINCT event_id, job_id, ts AS started_at, ts + INTERVAL 2 HOUR AS deadline,
       (SELECT max(ts) FROM job_events) > ts + INTERVAL 2 HOUR AS overdue
FROM job_events AS run
WHERE state = 'STARTED' AND NOT EXISTS (
    FROM job_events AS ending
    WHERE ending.job_id = run.job_id AND ending.state IN ('SUCCESS', 'FAILURE', 'REVOKED', 'RETRY')
      AND (ending.ts, ending.event_id) > (run.ts, run.event_id)
)
"""
