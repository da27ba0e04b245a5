-- Run period measures per UTC day, workspace and trigger type.
SELECT CAST(timezone('UTC', r.period_start_time) AS DATE) AS period_date,
       r.workspace_id, w.workspace_name, r.trigger_type,
       count(*) AS run_periods,
       count(DISTINCT r.run_id) AS distinct_runs,
       count(DISTINCT r.job_id) AS distinct_jobs,
       count(DISTINCT r.run_id) FILTER (WHERE r.result_state = 'SUCCEEDED') AS success_runs,
       count(DISTINCT r.run_id) FILTER (WHERE r.result_state = 'FAILED') AS failed_runs,
       avg(r.run_duration_seconds) AS avg_run_duration_s,
       CAST(sum(r.run_duration_seconds) AS BIGINT) AS total_run_duration_s,
       avg(r.queue_duration_seconds) AS avg_queue_duration_s
FROM job_run_timeline r
LEFT JOIN (SELECT workspace_id, any_value(workspace_name) AS workspace_name
           FROM workspaces GROUP BY ALL) w ON w.workspace_id = r.workspace_id
GROUP BY ALL
