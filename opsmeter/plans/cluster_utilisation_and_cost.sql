-- Use of each cluster by its nodes, and its cost, each summed up by itself.
WITH priced AS (
    SELECT u.*, u.usage_quantity * CAST((
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) AS DECIMAL(38, 6)) AS list_cost_usd
    FROM billing_usage u),
used AS (
    SELECT n.workspace_id, n.cluster_id, count(*) AS node_minutes, sum(t.core_count) AS core_minutes,
           avg(cpu_user_percent + cpu_system_percent) AS cpu, avg(mem_used_percent) AS memory,
           max(mem_used_percent) AS most
    FROM node_timeline n LEFT JOIN (SELECT DISTINCT ON (account_id, node_type) * FROM node_types) t
      ON t.account_id = n.account_id AND t.node_type = n.node_type
    GROUP BY ALL),
paid AS (
    SELECT workspace_id, usage_metadata.cluster_id AS cluster_id, sum(list_cost_usd) AS cost FROM priced
    WHERE billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT') AND usage_metadata.cluster_id IS NOT NULL
    GROUP BY ALL),
x AS (SELECT * FROM used FULL JOIN paid USING (workspace_id, cluster_id))
SELECT workspace_id, cluster_id,
       (SELECT c.cluster_name FROM clusters c
        WHERE c.workspace_id = x.workspace_id AND c.cluster_id = x.cluster_id
        ORDER BY c.change_time DESC, c.version_seq DESC LIMIT 1) AS cluster_name,
       coalesce(node_minutes, 0) AS node_minutes, CAST(core_minutes AS BIGINT) AS core_minutes,
       cpu AS avg_cpu_percent, memory AS avg_memory_percent, most AS max_memory_percent,
       cost AS list_cost_usd, CAST(cost AS DOUBLE) * (1 - cpu / 100) AS idle_cost_usd
FROM x
