-- Matched and orphan rates of every edge under the enrichment's rule.
SELECT edge, fact_rows, keyed_rows, matched_rows, keyed_rows - matched_rows AS orphan_rows,
       CASE WHEN fact_rows = 0 THEN NULL ELSE matched_rows / fact_rows END AS match_rate,
       CASE WHEN keyed_rows = 0 THEN NULL ELSE matched_rows / keyed_rows END AS keyed_match_rate
FROM (
SELECT 'billing_usage.ws' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM workspaces d WHERE d.workspace_id = f.workspace_id)) AS matched_rows
FROM billing_usage f
UNION ALL
SELECT 'billing_usage.price' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.sku_name IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM list_prices d WHERE d.sku_name = f.sku_name AND d.price_start_time <= f.usage_start_time AND (d.price_end_time IS NULL OR f.usage_start_time < d.price_end_time))) AS matched_rows
FROM billing_usage f
UNION ALL
SELECT 'billing_usage.cluster' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.cluster_id IS NOT NULL AND f.billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clusters d WHERE d.workspace_id = f.workspace_id AND d.cluster_id = f.usage_metadata.cluster_id AND d.change_time <= f.usage_start_time) AND f.billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')) AS matched_rows
FROM billing_usage f
UNION ALL
SELECT 'billing_usage.warehouse' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.warehouse_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM warehouses d WHERE d.workspace_id = f.workspace_id AND d.warehouse_id = f.usage_metadata.warehouse_id AND d.change_time <= f.usage_start_time)) AS matched_rows
FROM billing_usage f
UNION ALL
SELECT 'billing_usage.pool' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.instance_pool_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM instance_pools d WHERE d.workspace_id = f.workspace_id AND d.instance_pool_id = f.usage_metadata.instance_pool_id AND d.change_time <= f.usage_start_time)) AS matched_rows
FROM billing_usage f
UNION ALL
SELECT 'billing_usage.job' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.job_id IS NOT NULL AND f.billing_origin_product = 'JOBS') AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM jobs d WHERE d.workspace_id = f.workspace_id AND d.job_id = f.usage_metadata.job_id AND d.change_time <= f.usage_start_time) AND f.billing_origin_product = 'JOBS') AS matched_rows
FROM billing_usage f
UNION ALL
SELECT 'billing_usage.served' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.usage_metadata.endpoint_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM served_entities d WHERE d.workspace_id = f.workspace_id AND d.endpoint_id = f.usage_metadata.endpoint_id AND d.change_time <= f.usage_start_time)) AS matched_rows
FROM billing_usage f
UNION ALL
SELECT 'job_run_timeline.ws' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM workspaces d WHERE d.workspace_id = f.workspace_id)) AS matched_rows
FROM job_run_timeline f
UNION ALL
SELECT 'job_run_timeline.job' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.job_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM jobs d WHERE d.workspace_id = f.workspace_id AND d.job_id = f.job_id AND d.change_time <= f.period_start_time)) AS matched_rows
FROM job_run_timeline f
UNION ALL
SELECT 'query_history.ws' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM workspaces d WHERE d.workspace_id = f.workspace_id)) AS matched_rows
FROM query_history f
UNION ALL
SELECT 'query_history.warehouse' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.compute.warehouse_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM warehouses d WHERE d.workspace_id = f.workspace_id AND d.warehouse_id = f.compute.warehouse_id AND d.change_time <= f.start_time)) AS matched_rows
FROM query_history f
UNION ALL
SELECT 'query_history.cluster' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.compute.cluster_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clusters d WHERE d.workspace_id = f.workspace_id AND d.cluster_id = f.compute.cluster_id AND d.change_time <= f.start_time)) AS matched_rows
FROM query_history f
UNION ALL
SELECT 'table_lineage.ws' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM workspaces d WHERE d.workspace_id = f.workspace_id)) AS matched_rows
FROM table_lineage f
UNION ALL
SELECT 'table_lineage.query' AS edge, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.workspace_id IS NOT NULL AND f.statement_id IS NOT NULL) AS keyed_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM query_history d WHERE d.workspace_id = f.workspace_id AND d.statement_id = f.statement_id)) AS matched_rows
FROM table_lineage f
)
