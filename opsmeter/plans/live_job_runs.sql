-- One row per run from all its periods.
SELECT workspace_id, job_id, run_id, count(DISTINCT period_start_time) AS periods,
       min(period_start_time) AS start_time, max(period_end_time) AS last_time,
       arg_max(result_state, period_start_time) FILTER (result_state IS NOT NULL) AS result_state,
       max(run_duration_seconds) AS run_duration_seconds
FROM job_run_timeline GROUP BY workspace_id, job_id, run_id
