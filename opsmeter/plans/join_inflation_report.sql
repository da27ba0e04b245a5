-- Fact rows against rows after every literal left join, by joining.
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
f_table_lineage AS (SELECT row_number() OVER () AS rid, * FROM table_lineage)
SELECT model, fact_rows, joined_rows, joined_rows - fact_rows AS extra_rows FROM (
SELECT 'billing_usage' AS model, (SELECT count(*) FROM billing_usage) AS fact_rows,
       (SELECT count(*) FROM f_billing_usage f
        LEFT JOIN d_workspaces d_ws ON d_ws.workspace_id = f.workspace_id
        LEFT JOIN d_prices d_price ON d_price.sku_name = f.sku_name
       AND d_price.price_start_time <= f.usage_start_time AND (d_price.price_end_time IS NULL OR f.usage_start_time < d_price.price_end_time)
        LEFT JOIN d_clusters d_cluster ON d_cluster.workspace_id = f.workspace_id
       AND d_cluster.cluster_id = f.usage_metadata.cluster_id
       AND f.billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')
       AND d_cluster.change_time <= f.usage_start_time AND (d_cluster.next_change_time IS NULL OR f.usage_start_time < d_cluster.next_change_time)
        LEFT JOIN d_warehouses d_warehouse ON d_warehouse.workspace_id = f.workspace_id
       AND d_warehouse.warehouse_id = f.usage_metadata.warehouse_id
       AND d_warehouse.change_time <= f.usage_start_time AND (d_warehouse.next_change_time IS NULL OR f.usage_start_time < d_warehouse.next_change_time)
        LEFT JOIN d_pools d_pool ON d_pool.workspace_id = f.workspace_id
       AND d_pool.instance_pool_id = f.usage_metadata.instance_pool_id
       AND d_pool.change_time <= f.usage_start_time AND (d_pool.next_change_time IS NULL OR f.usage_start_time < d_pool.next_change_time)
        LEFT JOIN d_jobs d_job ON d_job.workspace_id = f.workspace_id
       AND d_job.job_id = f.usage_metadata.job_id
       AND f.billing_origin_product = 'JOBS'
       AND d_job.change_time <= f.usage_start_time AND (d_job.next_change_time IS NULL OR f.usage_start_time < d_job.next_change_time)
        LEFT JOIN d_served d_served ON d_served.workspace_id = f.workspace_id
       AND d_served.endpoint_id = f.usage_metadata.endpoint_id
       AND d_served.change_time <= f.usage_start_time AND (d_served.next_change_time IS NULL OR f.usage_start_time < d_served.next_change_time)) AS joined_rows
UNION ALL
SELECT 'job_run_timeline' AS model, (SELECT count(*) FROM job_run_timeline) AS fact_rows,
       (SELECT count(*) FROM f_job_run_timeline f
        LEFT JOIN d_workspaces d_ws ON d_ws.workspace_id = f.workspace_id
        LEFT JOIN d_jobs d_job ON d_job.workspace_id = f.workspace_id
       AND d_job.job_id = f.job_id
       AND d_job.change_time <= f.period_start_time AND (d_job.next_change_time IS NULL OR f.period_start_time < d_job.next_change_time)) AS joined_rows
UNION ALL
SELECT 'query_history' AS model, (SELECT count(*) FROM query_history) AS fact_rows,
       (SELECT count(*) FROM f_query_history f
        LEFT JOIN d_workspaces d_ws ON d_ws.workspace_id = f.workspace_id
        LEFT JOIN d_warehouses d_warehouse ON d_warehouse.workspace_id = f.workspace_id
       AND d_warehouse.warehouse_id = f.compute.warehouse_id
       AND d_warehouse.change_time <= f.start_time AND (d_warehouse.next_change_time IS NULL OR f.start_time < d_warehouse.next_change_time)
        LEFT JOIN d_clusters d_cluster ON d_cluster.workspace_id = f.workspace_id
       AND d_cluster.cluster_id = f.compute.cluster_id
       AND d_cluster.change_time <= f.start_time AND (d_cluster.next_change_time IS NULL OR f.start_time < d_cluster.next_change_time)) AS joined_rows
UNION ALL
SELECT 'table_lineage' AS model, (SELECT count(*) FROM table_lineage) AS fact_rows,
       (SELECT count(*) FROM f_table_lineage f
        LEFT JOIN d_workspaces d_ws ON d_ws.workspace_id = f.workspace_id
        LEFT JOIN d_statements d_query ON d_query.workspace_id = f.workspace_id
       AND d_query.statement_id = f.statement_id) AS joined_rows
)
