-- Each failed run belongs to the outage that its job's next success ends.
WITH run AS (
    SELECT workspace_id, job_id, run_id, min(period_start_time) AS s, max(period_end_time) AS e,
           max(struct_pack(t := period_start_time, state := result_state))
               FILTER (result_state IS NOT NULL) AS last
    FROM job_run_timeline GROUP BY ALL),
ended AS (SELECT *, last.state AS state FROM run WHERE last.state IN ('FAILED', 'SUCCEEDED')),
failed AS (
    SELECT f.*, g.run_id AS good, g.e AS recovery_time FROM ended f LEFT JOIN LATERAL (
        SELECT g.run_id, g.e FROM ended g
        WHERE g.workspace_id = f.workspace_id AND g.job_id = f.job_id AND g.state = 'SUCCEEDED'
          AND (g.s > f.s OR (g.s = f.s AND g.run_id > f.run_id))
        ORDER BY g.s, g.run_id LIMIT 1) g ON TRUE
    WHERE f.state = 'FAILED'),
outage AS (
    SELECT workspace_id, job_id, good, recovery_time, count(*) AS failed_runs,
           min(struct_pack(s := s, run_id := run_id)) AS first
    FROM failed GROUP BY ALL)
SELECT o.workspace_id, o.job_id, o.first.run_id AS first_failed_run_id, j.name AS job_name,
       o.first.s AS first_failure_time, o.failed_runs, o.recovery_time
FROM outage o LEFT JOIN LATERAL (
    SELECT name FROM jobs j
    WHERE j.workspace_id = o.workspace_id AND j.job_id = o.job_id AND j.change_time <= o.first.s
    ORDER BY j.change_time DESC, j.version_seq DESC LIMIT 1) j ON TRUE
