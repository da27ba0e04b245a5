-- Longest chain of tasks per job run, by following every chain; a chain longer than its run is a circle.
WITH RECURSIVE periods AS (SELECT DISTINCT * FROM job_task_run_timeline),
task AS (
    SELECT workspace_id, job_id, job_run_id, task_key, min(period_start_time) AS first_start,
           CAST(coalesce(sum(execution_duration_seconds), 0) AS BIGINT) AS seconds
    FROM periods GROUP BY ALL),
defined AS (
    SELECT t.*, d.depends_on_keys FROM task t LEFT JOIN LATERAL (
        SELECT depends_on_keys FROM job_tasks d
        WHERE d.workspace_id = t.workspace_id AND d.job_id = t.job_id AND d.task_key = t.task_key
          AND d.change_time <= t.first_start
        ORDER BY d.change_time DESC, d.version_seq DESC LIMIT 1) d ON TRUE),
run AS (
    SELECT workspace_id, job_id, job_run_id, count(*) AS tasks,
           CAST(sum(seconds) AS BIGINT) AS total_seconds
    FROM task GROUP BY ALL),
chain AS (
    SELECT workspace_id, job_id, job_run_id, task_key, seconds, 1 AS length FROM task
    UNION ALL
    SELECT d.workspace_id, d.job_id, d.job_run_id, d.task_key, c.seconds + d.seconds, c.length + 1
    FROM chain c
    JOIN run r ON r.workspace_id = c.workspace_id AND r.job_id = c.job_id AND r.job_run_id = c.job_run_id
    JOIN defined d ON d.workspace_id = c.workspace_id AND d.job_id = c.job_id
        AND d.job_run_id = c.job_run_id AND list_contains(d.depends_on_keys, c.task_key)
    WHERE c.length <= r.tasks)
SELECT r.*, (SELECT CASE WHEN max(c.length) <= r.tasks THEN max(c.seconds) END FROM chain c
             WHERE c.workspace_id = r.workspace_id AND c.job_id = r.job_id
               AND c.job_run_id = r.job_run_id) AS critical_seconds
FROM run r
