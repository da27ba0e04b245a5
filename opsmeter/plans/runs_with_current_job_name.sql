-- Job run periods with the name of the job's newest live version.
WITH current_jobs AS (
    SELECT workspace_id, job_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id
                                     ORDER BY change_time DESC, version_seq DESC) AS rn
        FROM jobs)
    WHERE rn = 1 AND delete_time IS NULL
)
SELECT r.workspace_id, r.job_id, r.run_id, r.period_start_time, c.name AS current_job_name
FROM job_run_timeline r
LEFT JOIN current_jobs c ON c.workspace_id = r.workspace_id AND c.job_id = r.job_id
