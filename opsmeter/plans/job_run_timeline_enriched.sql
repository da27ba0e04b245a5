-- Every run period with the workspace name and the job version in force at its start.
SELECT r.workspace_id, r.job_id, r.run_id, r.period_start_time, r.result_state,
       r.run_duration_seconds, w.workspace_name, j.job_name, j.creator_id, j.run_as
FROM job_run_timeline r
LEFT JOIN (SELECT workspace_id, any_value(workspace_name) AS workspace_name
           FROM workspaces GROUP BY ALL) w ON w.workspace_id = r.workspace_id
LEFT JOIN LATERAL (
    SELECT h.name AS job_name, h.creator_id, h.run_as FROM jobs h
    WHERE h.workspace_id = r.workspace_id AND h.job_id = r.job_id
      AND h.change_time <= r.period_start_time
    ORDER BY h.change_time DESC, h.version_seq DESC LIMIT 1) j ON TRUE
