-- One row per task run period and distinct compute id, with the latest cluster version by then.
WITH versions AS ({cluster_dimension_versions}),
used AS (
    SELECT workspace_id, job_id, run_id, task_key, period_start_time,
           unnest(list_distinct(compute_ids)) AS cluster_id
    FROM job_task_run_timeline)
SELECT u.*, v.cluster_name, v.dbr_version, v.worker_node_type, v.worker_core_count, v.worker_pool_name
FROM used u LEFT JOIN LATERAL (
    SELECT * FROM versions d
    WHERE d.workspace_id = u.workspace_id AND d.cluster_id = u.cluster_id
      AND d.valid_from <= u.period_start_time
    ORDER BY d.valid_from DESC, d.version_seq DESC LIMIT 1) v ON TRUE
