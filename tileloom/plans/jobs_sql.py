"""What the queue's jobs return, stated in DuckDB SQL. The tests compare the jobs with it."""

LATEST_EVENTS = """
SELECT * FROM job_events QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, event_id DESC) = 1
"""

RUNS = """
SELECT s.event_id, s.job_id, s.worker, s.ts AS started_at, e.ts AS ended_at, e.state AS end_state
FROM job_events s
LEFT JOIN job_events e
  ON e.job_id = s.job_id AND e.state IN ('SUCCESS', 'FAILURE', 'REVOKED', 'RETRY')
 AND (e.ts > s.ts OR (e.ts = s.ts AND e.event_id > s.event_id))
WHERE s.state = 'STARTED'
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY e.ts, e.event_id) = 1
"""

JOB_STATUS = f"""
SELECT job_id, state, ts AS state_at,
       CASE WHEN state = 'SUCCESS' THEN 'completed' WHEN state = 'FAILURE' THEN 'failed'
            WHEN state = 'STARTED' THEN 'processing' WHEN state != 'PENDING' THEN state
            WHEN EXISTS (SELECT 1 FROM worker_tasks
                         WHERE task_name = 'app.tasks.process_uploaded_image' AND contains(args, job_id))
            THEN 'processing' ELSE 'queued' END AS status,
       CASE WHEN state = 'SUCCESS' THEN latest.result END AS result,
       CASE WHEN state = 'FAILURE' THEN latest.result END AS error
FROM ({LATEST_EVENTS}) latest
"""

MATCH_WORKER_TASKS = """
SELECT job_id, task_id, worker, list_name, task_id = job_id AS own_task, count(*) OVER (PARTITION BY job_id) AS matches
FROM (SELECT DISTINCT job_id FROM job_events)
JOIN (SELECT DISTINCT * FROM worker_tasks WHERE task_name = 'app.tasks.process_uploaded_image')
  ON contains(args, job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY list_name != 'active', worker, slot) = 1
"""

EXPIRE_JOB_RESULTS = f"""
SELECT job_id, state, ts AS finished_at, ts + INTERVAL 3600 SECOND AS expires_at,
       expires_at <= present AS expired, CASE WHEN NOT expired THEN latest.result END AS result
FROM (SELECT *, max(ts) OVER () AS present FROM ({LATEST_EVENTS})) latest
WHERE state IN ('SUCCESS', 'FAILURE', 'REVOKED')
"""

OVERDUE_JOBS = f"""
SELECT * FROM (
    SELECT *, (epoch_us(coalesce(ended_at, (SELECT max(ts) FROM job_events))) - epoch_us(started_at)) / 1e6 AS seconds
    FROM ({RUNS})
) WHERE seconds > 7200
"""

WORKER_REPORT = f"""
WITH facts AS (
    SELECT coalesce(worker, 'unknown') AS worker, coalesce(end_state, 'open') AS ending,
           epoch_us(ended_at) - epoch_us(started_at) AS micros, NULL AS list_name
    FROM ({RUNS})
    UNION ALL
    SELECT worker, NULL, NULL, list_name FROM (SELECT DISTINCT * FROM worker_tasks)
)
SELECT worker, count(ending) AS runs,
       count(*) FILTER (ending = 'SUCCESS') AS succeeded, count(*) FILTER (ending = 'FAILURE') AS failed,
       count(*) FILTER (ending = 'REVOKED') AS revoked, count(*) FILTER (ending = 'RETRY') AS retried,
       count(*) FILTER (ending = 'open') AS still_open,
       coalesce(sum(micros), 0) / 1e6 AS busy_seconds, median(micros::DOUBLE) / 1e6 AS median_seconds,
       count(*) FILTER (list_name = 'active') AS active_tasks,
       count(*) FILTER (list_name = 'reserved') AS reserved_tasks
FROM facts GROUP BY worker
"""
