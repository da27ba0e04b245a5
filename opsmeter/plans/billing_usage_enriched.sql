-- Every billing usage row once, with the price, cost and dimension versions
-- in force at usage_start_time.  Each lookup picks the single latest version
-- at or before the event time, so this states the rule without validity
-- windows.
WITH node AS (
    SELECT account_id, node_type, any_value(core_count) AS core_count,
           any_value(memory_mb) AS memory_mb, any_value(gpu_count) AS gpu_count
    FROM node_types GROUP BY ALL
),
ws AS (
    SELECT workspace_id, any_value(workspace_name) AS workspace_name
    FROM workspaces GROUP BY ALL
),
cluster_dim AS (
    SELECT c.workspace_id, c.cluster_id, c.change_time, c.version_seq, c.cluster_name,
           c.owned_by AS cluster_owner, c.dbr_version, c.data_security_mode,
           wn.core_count AS worker_core_count, wn.memory_mb AS worker_memory_mb,
           wn.gpu_count AS worker_gpu_count, dn.core_count AS driver_core_count,
           p.instance_pool_name AS worker_pool_name, pn.core_count AS worker_pool_core_count
    FROM clusters c
    LEFT JOIN node wn ON wn.account_id = c.account_id AND wn.node_type = c.worker_node_type
    LEFT JOIN node dn ON dn.account_id = c.account_id AND dn.node_type = c.driver_node_type
    LEFT JOIN LATERAL (
        SELECT ip.instance_pool_name, ip.node_type FROM instance_pools ip
        WHERE ip.workspace_id = c.workspace_id
          AND ip.instance_pool_id = c.worker_instance_pool_id
          AND ip.change_time <= c.change_time
        ORDER BY ip.change_time DESC, ip.version_seq DESC LIMIT 1) p ON TRUE
    LEFT JOIN node pn ON pn.account_id = c.account_id AND pn.node_type = p.node_type
),
pool_dim AS (
    SELECT ip.workspace_id, ip.instance_pool_id, ip.change_time, ip.version_seq,
           ip.instance_pool_name, n.core_count AS pool_core_count
    FROM instance_pools ip
    LEFT JOIN node n ON n.account_id = ip.account_id AND n.node_type = ip.node_type
),
served_cut AS (
    SELECT * FROM served_entities s
    WHERE s.served_entity_id = (
        SELECT max(s2.served_entity_id) FROM served_entities s2
        WHERE s2.workspace_id = s.workspace_id AND s2.endpoint_id = s.endpoint_id
          AND s2.change_time = s.change_time)
)
SELECT u.record_id, u.workspace_id, u.billing_origin_product, u.sku_name,
       u.usage_start_time, u.usage_quantity,
       pr.rate AS list_price_usd,
       u.usage_quantity * CAST(pr.rate AS DECIMAL(38, 6)) AS list_cost_usd,
       w.workspace_name,
       cl.cluster_name, cl.cluster_owner, cl.dbr_version, cl.worker_core_count,
       cl.worker_memory_mb, cl.worker_gpu_count, cl.driver_core_count,
       cl.worker_pool_name, cl.worker_pool_core_count,
       wh.warehouse_name, wh.warehouse_size,
       po.instance_pool_name, po.pool_core_count,
       jb.job_name,
       se.endpoint_name, se.served_entity_name
FROM billing_usage u
LEFT JOIN ws w ON w.workspace_id = u.workspace_id
LEFT JOIN LATERAL (
    SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") AS rate
    FROM list_prices p
    WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
      AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
    ORDER BY p.price_start_time DESC LIMIT 1) pr ON TRUE
LEFT JOIN LATERAL (
    SELECT * FROM cluster_dim d
    WHERE u.billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')
      AND d.workspace_id = u.workspace_id AND d.cluster_id = u.usage_metadata.cluster_id
      AND d.change_time <= u.usage_start_time
    ORDER BY d.change_time DESC, d.version_seq DESC LIMIT 1) cl ON TRUE
LEFT JOIN LATERAL (
    SELECT h.warehouse_name, h.warehouse_size FROM warehouses h
    WHERE h.workspace_id = u.workspace_id AND h.warehouse_id = u.usage_metadata.warehouse_id
      AND h.change_time <= u.usage_start_time
    ORDER BY h.change_time DESC, h.version_seq DESC LIMIT 1) wh ON TRUE
LEFT JOIN LATERAL (
    SELECT d.instance_pool_name, d.pool_core_count FROM pool_dim d
    WHERE d.workspace_id = u.workspace_id
      AND d.instance_pool_id = u.usage_metadata.instance_pool_id
      AND d.change_time <= u.usage_start_time
    ORDER BY d.change_time DESC, d.version_seq DESC LIMIT 1) po ON TRUE
LEFT JOIN LATERAL (
    SELECT h.name AS job_name FROM jobs h
    WHERE u.billing_origin_product = 'JOBS'
      AND h.workspace_id = u.workspace_id AND h.job_id = u.usage_metadata.job_id
      AND h.change_time <= u.usage_start_time
    ORDER BY h.change_time DESC, h.version_seq DESC LIMIT 1) jb ON TRUE
LEFT JOIN LATERAL (
    SELECT h.endpoint_name, h.served_entity_name FROM served_cut h
    WHERE h.workspace_id = u.workspace_id AND h.endpoint_id = u.usage_metadata.endpoint_id
      AND h.change_time <= u.usage_start_time
    ORDER BY h.change_time DESC, h.version_seq DESC LIMIT 1) se ON TRUE
