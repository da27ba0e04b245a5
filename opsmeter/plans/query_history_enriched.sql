-- Every statement with the warehouse and cluster versions in force at its start.
WITH cluster_dim AS ({cluster_dimension_versions})
SELECT q.statement_id, q.workspace_id, q.start_time, q.compute.type AS compute_type,
       q.execution_status, w.workspace_name, wh.warehouse_name, wh.warehouse_size,
       cl.cluster_name, cl.worker_core_count, cl.worker_pool_name, cl.worker_pool_core_count
FROM query_history q
LEFT JOIN (SELECT workspace_id, any_value(workspace_name) AS workspace_name
           FROM workspaces GROUP BY ALL) w ON w.workspace_id = q.workspace_id
LEFT JOIN LATERAL (
    SELECT h.warehouse_name, h.warehouse_size FROM warehouses h
    WHERE h.workspace_id = q.workspace_id AND h.warehouse_id = q.compute.warehouse_id
      AND h.change_time <= q.start_time
    ORDER BY h.change_time DESC, h.version_seq DESC LIMIT 1) wh ON TRUE
LEFT JOIN LATERAL (
    SELECT d.* FROM cluster_dim d
    WHERE d.workspace_id = q.workspace_id AND d.cluster_id = q.compute.cluster_id
      AND d.valid_from <= q.start_time
    ORDER BY d.valid_from DESC, d.version_seq DESC LIMIT 1) cl ON TRUE
