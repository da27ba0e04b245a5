-- Rows of each fact, and those whose job, workspace or cluster version is known.
SELECT 'job_task_run_timeline' AS model, 'job_task_run_timeline_metrics' AS table_name, 'OK' AS status,
       count(*) AS rows_written, count_if(EXISTS (
           SELECT 1 FROM jobs j WHERE j.workspace_id = f.workspace_id AND j.job_id = f.job_id
             AND j.change_time <= f.period_start_time)) AS matched_rows
FROM job_task_run_timeline f
UNION ALL
SELECT 'pipeline_update_timeline', 'pipeline_update_timeline_metrics', 'OK', count(*), count_if(EXISTS (
    SELECT 1 FROM workspaces w WHERE w.workspace_id = f.workspace_id))
FROM pipeline_update_timeline f
UNION ALL
SELECT 'node_timeline', 'node_timeline_metrics', 'OK', count(*), count_if(EXISTS (
    SELECT 1 FROM clusters c WHERE c.workspace_id = f.workspace_id AND c.cluster_id = f.cluster_id
      AND c.change_time <= f.start_time))
FROM node_timeline f
