-- Orphan key values of every edge, with their rows and first and last event time.
SELECT 'billing_usage.ws' AS edge, [CAST(f.workspace_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.usage_start_time) AS first_seen, max(f.usage_start_time) AS last_seen
FROM billing_usage f
WHERE f.workspace_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM workspaces d WHERE d.workspace_id = f.workspace_id)
GROUP BY ALL
UNION ALL
SELECT 'billing_usage.price' AS edge, [CAST(f.sku_name AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.usage_start_time) AS first_seen, max(f.usage_start_time) AS last_seen
FROM billing_usage f
WHERE f.sku_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM list_prices d WHERE d.sku_name = f.sku_name AND d.price_start_time <= f.usage_start_time AND (d.price_end_time IS NULL OR f.usage_start_time < d.price_end_time))
GROUP BY ALL
UNION ALL
SELECT 'billing_usage.cluster' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.usage_metadata.cluster_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.usage_start_time) AS first_seen, max(f.usage_start_time) AS last_seen
FROM billing_usage f
WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.cluster_id IS NOT NULL AND f.billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')
  AND NOT EXISTS (SELECT 1 FROM clusters d WHERE d.workspace_id = f.workspace_id AND d.cluster_id = f.usage_metadata.cluster_id AND d.change_time <= f.usage_start_time)
GROUP BY ALL
UNION ALL
SELECT 'billing_usage.warehouse' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.usage_metadata.warehouse_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.usage_start_time) AS first_seen, max(f.usage_start_time) AS last_seen
FROM billing_usage f
WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.warehouse_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM warehouses d WHERE d.workspace_id = f.workspace_id AND d.warehouse_id = f.usage_metadata.warehouse_id AND d.change_time <= f.usage_start_time)
GROUP BY ALL
UNION ALL
SELECT 'billing_usage.pool' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.usage_metadata.instance_pool_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.usage_start_time) AS first_seen, max(f.usage_start_time) AS last_seen
FROM billing_usage f
WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.instance_pool_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM instance_pools d WHERE d.workspace_id = f.workspace_id AND d.instance_pool_id = f.usage_metadata.instance_pool_id AND d.change_time <= f.usage_start_time)
GROUP BY ALL
UNION ALL
SELECT 'billing_usage.job' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.usage_metadata.job_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.usage_start_time) AS first_seen, max(f.usage_start_time) AS last_seen
FROM billing_usage f
WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.job_id IS NOT NULL AND f.billing_origin_product = 'JOBS'
  AND NOT EXISTS (SELECT 1 FROM jobs d WHERE d.workspace_id = f.workspace_id AND d.job_id = f.usage_metadata.job_id AND d.change_time <= f.usage_start_time)
GROUP BY ALL
UNION ALL
SELECT 'billing_usage.served' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.usage_metadata.endpoint_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.usage_start_time) AS first_seen, max(f.usage_start_time) AS last_seen
FROM billing_usage f
WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.endpoint_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM served_entities d WHERE d.workspace_id = f.workspace_id AND d.endpoint_id = f.usage_metadata.endpoint_id AND d.change_time <= f.usage_start_time)
GROUP BY ALL
UNION ALL
SELECT 'job_run_timeline.ws' AS edge, [CAST(f.workspace_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.period_start_time) AS first_seen, max(f.period_start_time) AS last_seen
FROM job_run_timeline f
WHERE f.workspace_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM workspaces d WHERE d.workspace_id = f.workspace_id)
GROUP BY ALL
UNION ALL
SELECT 'job_run_timeline.job' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.job_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.period_start_time) AS first_seen, max(f.period_start_time) AS last_seen
FROM job_run_timeline f
WHERE f.workspace_id IS NOT NULL AND f.job_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM jobs d WHERE d.workspace_id = f.workspace_id AND d.job_id = f.job_id AND d.change_time <= f.period_start_time)
GROUP BY ALL
UNION ALL
SELECT 'query_history.ws' AS edge, [CAST(f.workspace_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.start_time) AS first_seen, max(f.start_time) AS last_seen
FROM query_history f
WHERE f.workspace_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM workspaces d WHERE d.workspace_id = f.workspace_id)
GROUP BY ALL
UNION ALL
SELECT 'query_history.warehouse' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.compute.warehouse_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.start_time) AS first_seen, max(f.start_time) AS last_seen
FROM query_history f
WHERE f.workspace_id IS NOT NULL AND f.compute.warehouse_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM warehouses d WHERE d.workspace_id = f.workspace_id AND d.warehouse_id = f.compute.warehouse_id AND d.change_time <= f.start_time)
GROUP BY ALL
UNION ALL
SELECT 'query_history.cluster' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.compute.cluster_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.start_time) AS first_seen, max(f.start_time) AS last_seen
FROM query_history f
WHERE f.workspace_id IS NOT NULL AND f.compute.cluster_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clusters d WHERE d.workspace_id = f.workspace_id AND d.cluster_id = f.compute.cluster_id AND d.change_time <= f.start_time)
GROUP BY ALL
UNION ALL
SELECT 'table_lineage.ws' AS edge, [CAST(f.workspace_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.event_time) AS first_seen, max(f.event_time) AS last_seen
FROM table_lineage f
WHERE f.workspace_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM workspaces d WHERE d.workspace_id = f.workspace_id)
GROUP BY ALL
UNION ALL
SELECT 'table_lineage.query' AS edge, [CAST(f.workspace_id AS VARCHAR), CAST(f.statement_id AS VARCHAR)] AS key, count(*) AS orphan_rows,
       min(f.event_time) AS first_seen, max(f.event_time) AS last_seen
FROM table_lineage f
WHERE f.workspace_id IS NOT NULL AND f.statement_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM query_history d WHERE d.workspace_id = f.workspace_id AND d.statement_id = f.statement_id)
GROUP BY ALL
