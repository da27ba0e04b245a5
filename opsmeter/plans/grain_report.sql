-- Grain test of every table: rows, NULL keys, distinct keys, share, most rows per key.
SELECT table_name, grain, CAST(rows AS BIGINT) AS rows,
       CAST(null_key_rows AS BIGINT) AS null_key_rows,
       CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CASE WHEN rows = 0 THEN NULL ELSE distinct_keys / rows END AS unique_share,
       CAST(max_rows_per_key AS BIGINT) AS max_rows_per_key FROM (
SELECT 'workspaces' AS table_name, 'workspace_id' AS grain,
       (SELECT count(*) FROM workspaces) AS rows,
       (SELECT count(*) FROM workspaces WHERE workspace_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id FROM workspaces WHERE workspace_id IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM workspaces WHERE workspace_id IS NOT NULL
                                       GROUP BY workspace_id)) AS max_rows_per_key
UNION ALL
SELECT 'node_types' AS table_name, 'account_id, node_type' AS grain,
       (SELECT count(*) FROM node_types) AS rows,
       (SELECT count(*) FROM node_types WHERE account_id IS NULL OR node_type IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT account_id, node_type FROM node_types WHERE account_id IS NOT NULL AND node_type IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM node_types WHERE account_id IS NOT NULL AND node_type IS NOT NULL
                                       GROUP BY account_id, node_type)) AS max_rows_per_key
UNION ALL
SELECT 'list_prices' AS table_name, 'sku_name, price_start_time' AS grain,
       (SELECT count(*) FROM list_prices) AS rows,
       (SELECT count(*) FROM list_prices WHERE sku_name IS NULL OR price_start_time IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT sku_name, price_start_time FROM list_prices WHERE sku_name IS NOT NULL AND price_start_time IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM list_prices WHERE sku_name IS NOT NULL AND price_start_time IS NOT NULL
                                       GROUP BY sku_name, price_start_time)) AS max_rows_per_key
UNION ALL
SELECT 'clusters' AS table_name, 'workspace_id, cluster_id, change_time' AS grain,
       (SELECT count(*) FROM clusters) AS rows,
       (SELECT count(*) FROM clusters WHERE workspace_id IS NULL OR cluster_id IS NULL OR change_time IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, cluster_id, change_time FROM clusters WHERE workspace_id IS NOT NULL AND cluster_id IS NOT NULL AND change_time IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM clusters WHERE workspace_id IS NOT NULL AND cluster_id IS NOT NULL AND change_time IS NOT NULL
                                       GROUP BY workspace_id, cluster_id, change_time)) AS max_rows_per_key
UNION ALL
SELECT 'instance_pools' AS table_name, 'workspace_id, instance_pool_id, change_time' AS grain,
       (SELECT count(*) FROM instance_pools) AS rows,
       (SELECT count(*) FROM instance_pools WHERE workspace_id IS NULL OR instance_pool_id IS NULL OR change_time IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, instance_pool_id, change_time FROM instance_pools WHERE workspace_id IS NOT NULL AND instance_pool_id IS NOT NULL AND change_time IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM instance_pools WHERE workspace_id IS NOT NULL AND instance_pool_id IS NOT NULL AND change_time IS NOT NULL
                                       GROUP BY workspace_id, instance_pool_id, change_time)) AS max_rows_per_key
UNION ALL
SELECT 'warehouses' AS table_name, 'workspace_id, warehouse_id, change_time' AS grain,
       (SELECT count(*) FROM warehouses) AS rows,
       (SELECT count(*) FROM warehouses WHERE workspace_id IS NULL OR warehouse_id IS NULL OR change_time IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, warehouse_id, change_time FROM warehouses WHERE workspace_id IS NOT NULL AND warehouse_id IS NOT NULL AND change_time IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM warehouses WHERE workspace_id IS NOT NULL AND warehouse_id IS NOT NULL AND change_time IS NOT NULL
                                       GROUP BY workspace_id, warehouse_id, change_time)) AS max_rows_per_key
UNION ALL
SELECT 'jobs' AS table_name, 'workspace_id, job_id, change_time' AS grain,
       (SELECT count(*) FROM jobs) AS rows,
       (SELECT count(*) FROM jobs WHERE workspace_id IS NULL OR job_id IS NULL OR change_time IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, job_id, change_time FROM jobs WHERE workspace_id IS NOT NULL AND job_id IS NOT NULL AND change_time IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM jobs WHERE workspace_id IS NOT NULL AND job_id IS NOT NULL AND change_time IS NOT NULL
                                       GROUP BY workspace_id, job_id, change_time)) AS max_rows_per_key
UNION ALL
SELECT 'served_entities' AS table_name, 'workspace_id, served_entity_id, change_time' AS grain,
       (SELECT count(*) FROM served_entities) AS rows,
       (SELECT count(*) FROM served_entities WHERE workspace_id IS NULL OR served_entity_id IS NULL OR change_time IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, served_entity_id, change_time FROM served_entities WHERE workspace_id IS NOT NULL AND served_entity_id IS NOT NULL AND change_time IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM served_entities WHERE workspace_id IS NOT NULL AND served_entity_id IS NOT NULL AND change_time IS NOT NULL
                                       GROUP BY workspace_id, served_entity_id, change_time)) AS max_rows_per_key
UNION ALL
SELECT 'billing_usage' AS table_name, 'record_id' AS grain,
       (SELECT count(*) FROM billing_usage) AS rows,
       (SELECT count(*) FROM billing_usage WHERE record_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT record_id FROM billing_usage WHERE record_id IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM billing_usage WHERE record_id IS NOT NULL
                                       GROUP BY record_id)) AS max_rows_per_key
UNION ALL
SELECT 'job_run_timeline' AS table_name, 'workspace_id, run_id, period_start_time' AS grain,
       (SELECT count(*) FROM job_run_timeline) AS rows,
       (SELECT count(*) FROM job_run_timeline WHERE workspace_id IS NULL OR run_id IS NULL OR period_start_time IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, run_id, period_start_time FROM job_run_timeline WHERE workspace_id IS NOT NULL AND run_id IS NOT NULL AND period_start_time IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM job_run_timeline WHERE workspace_id IS NOT NULL AND run_id IS NOT NULL AND period_start_time IS NOT NULL
                                       GROUP BY workspace_id, run_id, period_start_time)) AS max_rows_per_key
UNION ALL
SELECT 'query_history' AS table_name, 'statement_id' AS grain,
       (SELECT count(*) FROM query_history) AS rows,
       (SELECT count(*) FROM query_history WHERE statement_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT statement_id FROM query_history WHERE statement_id IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM query_history WHERE statement_id IS NOT NULL
                                       GROUP BY statement_id)) AS max_rows_per_key
UNION ALL
SELECT 'table_lineage' AS table_name, 'record_id' AS grain,
       (SELECT count(*) FROM table_lineage) AS rows,
       (SELECT count(*) FROM table_lineage WHERE record_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT record_id FROM table_lineage WHERE record_id IS NOT NULL)) AS distinct_keys,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM table_lineage WHERE record_id IS NOT NULL
                                       GROUP BY record_id)) AS max_rows_per_key
)
