-- Dimension rows used and most fact rows on one, per edge, by brute force.
WITH d_workspaces AS (SELECT row_number() OVER () AS pid, * FROM workspaces),
d_statements AS (SELECT row_number() OVER () AS pid, * FROM query_history),
d_prices AS (SELECT row_number() OVER () AS pid, * FROM list_prices),
d_clusters AS (SELECT row_number() OVER () AS pid, *, lead(change_time) OVER (PARTITION BY workspace_id, cluster_id ORDER BY change_time) AS next_change_time FROM clusters),
d_warehouses AS (SELECT row_number() OVER () AS pid, *, lead(change_time) OVER (PARTITION BY workspace_id, warehouse_id ORDER BY change_time) AS next_change_time FROM warehouses),
d_pools AS (SELECT row_number() OVER () AS pid, *, lead(change_time) OVER (PARTITION BY workspace_id, instance_pool_id ORDER BY change_time) AS next_change_time FROM instance_pools),
d_jobs AS (SELECT row_number() OVER () AS pid, *, lead(change_time) OVER (PARTITION BY workspace_id, job_id ORDER BY change_time) AS next_change_time FROM jobs),
d_served AS (SELECT row_number() OVER () AS pid, *, lead(change_time) OVER (PARTITION BY workspace_id, endpoint_id ORDER BY change_time) AS next_change_time FROM served_entities),
f_billing_usage AS (SELECT row_number() OVER () AS rid, * FROM billing_usage),
f_job_run_timeline AS (SELECT row_number() OVER () AS rid, * FROM job_run_timeline),
f_query_history AS (SELECT row_number() OVER () AS rid, * FROM query_history),
f_table_lineage AS (SELECT row_number() OVER () AS rid, * FROM table_lineage),
k_billing_usage_ws AS (
    SELECT d.pid, count(*) AS c FROM f_billing_usage f
    JOIN d_workspaces d ON d.workspace_id = f.workspace_id
    GROUP BY d.pid),
k_billing_usage_price AS (
    SELECT d.pid, count(*) AS c FROM f_billing_usage f
    JOIN d_prices d ON d.sku_name = f.sku_name
       AND d.price_start_time <= f.usage_start_time AND (d.price_end_time IS NULL OR f.usage_start_time < d.price_end_time)
    GROUP BY d.pid),
k_billing_usage_cluster AS (
    SELECT d.pid, count(*) AS c FROM f_billing_usage f
    JOIN d_clusters d ON d.workspace_id = f.workspace_id
       AND d.cluster_id = f.usage_metadata.cluster_id
       AND f.billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')
       AND d.change_time <= f.usage_start_time AND (d.next_change_time IS NULL OR f.usage_start_time < d.next_change_time)
    GROUP BY d.pid),
k_billing_usage_warehouse AS (
    SELECT d.pid, count(*) AS c FROM f_billing_usage f
    JOIN d_warehouses d ON d.workspace_id = f.workspace_id
       AND d.warehouse_id = f.usage_metadata.warehouse_id
       AND d.change_time <= f.usage_start_time AND (d.next_change_time IS NULL OR f.usage_start_time < d.next_change_time)
    GROUP BY d.pid),
k_billing_usage_pool AS (
    SELECT d.pid, count(*) AS c FROM f_billing_usage f
    JOIN d_pools d ON d.workspace_id = f.workspace_id
       AND d.instance_pool_id = f.usage_metadata.instance_pool_id
       AND d.change_time <= f.usage_start_time AND (d.next_change_time IS NULL OR f.usage_start_time < d.next_change_time)
    GROUP BY d.pid),
k_billing_usage_job AS (
    SELECT d.pid, count(*) AS c FROM f_billing_usage f
    JOIN d_jobs d ON d.workspace_id = f.workspace_id
       AND d.job_id = f.usage_metadata.job_id
       AND f.billing_origin_product = 'JOBS'
       AND d.change_time <= f.usage_start_time AND (d.next_change_time IS NULL OR f.usage_start_time < d.next_change_time)
    GROUP BY d.pid),
k_billing_usage_served AS (
    SELECT d.pid, count(*) AS c FROM f_billing_usage f
    JOIN d_served d ON d.workspace_id = f.workspace_id
       AND d.endpoint_id = f.usage_metadata.endpoint_id
       AND d.change_time <= f.usage_start_time AND (d.next_change_time IS NULL OR f.usage_start_time < d.next_change_time)
    GROUP BY d.pid),
k_job_run_timeline_ws AS (
    SELECT d.pid, count(*) AS c FROM f_job_run_timeline f
    JOIN d_workspaces d ON d.workspace_id = f.workspace_id
    GROUP BY d.pid),
k_job_run_timeline_job AS (
    SELECT d.pid, count(*) AS c FROM f_job_run_timeline f
    JOIN d_jobs d ON d.workspace_id = f.workspace_id
       AND d.job_id = f.job_id
       AND d.change_time <= f.period_start_time AND (d.next_change_time IS NULL OR f.period_start_time < d.next_change_time)
    GROUP BY d.pid),
k_query_history_ws AS (
    SELECT d.pid, count(*) AS c FROM f_query_history f
    JOIN d_workspaces d ON d.workspace_id = f.workspace_id
    GROUP BY d.pid),
k_query_history_warehouse AS (
    SELECT d.pid, count(*) AS c FROM f_query_history f
    JOIN d_warehouses d ON d.workspace_id = f.workspace_id
       AND d.warehouse_id = f.compute.warehouse_id
       AND d.change_time <= f.start_time AND (d.next_change_time IS NULL OR f.start_time < d.next_change_time)
    GROUP BY d.pid),
k_query_history_cluster AS (
    SELECT d.pid, count(*) AS c FROM f_query_history f
    JOIN d_clusters d ON d.workspace_id = f.workspace_id
       AND d.cluster_id = f.compute.cluster_id
       AND d.change_time <= f.start_time AND (d.next_change_time IS NULL OR f.start_time < d.next_change_time)
    GROUP BY d.pid),
k_table_lineage_ws AS (
    SELECT d.pid, count(*) AS c FROM f_table_lineage f
    JOIN d_workspaces d ON d.workspace_id = f.workspace_id
    GROUP BY d.pid),
k_table_lineage_query AS (
    SELECT d.pid, count(*) AS c FROM f_table_lineage f
    JOIN d_statements d ON d.workspace_id = f.workspace_id
       AND d.statement_id = f.statement_id
    GROUP BY d.pid)
SELECT 'billing_usage.ws' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_billing_usage_ws
UNION ALL
SELECT 'billing_usage.price' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_billing_usage_price
UNION ALL
SELECT 'billing_usage.cluster' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_billing_usage_cluster
UNION ALL
SELECT 'billing_usage.warehouse' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_billing_usage_warehouse
UNION ALL
SELECT 'billing_usage.pool' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_billing_usage_pool
UNION ALL
SELECT 'billing_usage.job' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_billing_usage_job
UNION ALL
SELECT 'billing_usage.served' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_billing_usage_served
UNION ALL
SELECT 'job_run_timeline.ws' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_job_run_timeline_ws
UNION ALL
SELECT 'job_run_timeline.job' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_job_run_timeline_job
UNION ALL
SELECT 'query_history.ws' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_query_history_ws
UNION ALL
SELECT 'query_history.warehouse' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_query_history_warehouse
UNION ALL
SELECT 'query_history.cluster' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_query_history_cluster
UNION ALL
SELECT 'table_lineage.ws' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_table_lineage_ws
UNION ALL
SELECT 'table_lineage.query' AS edge, count(*) AS parents_used, CAST(coalesce(max(c), 0) AS BIGINT) AS max_children FROM k_table_lineage_query
