-- Each distinct cluster version with its validity window, node hardware, and
-- the worker pool version in force at the cluster version's change time.
WITH node AS (
    SELECT account_id, node_type, any_value(core_count) AS core_count,
           any_value(memory_mb) AS memory_mb, any_value(gpu_count) AS gpu_count
    FROM node_types GROUP BY ALL
),
versions AS (
    SELECT DISTINCT ON (version_seq) * FROM clusters
)
SELECT c.version_seq, c.workspace_id, c.cluster_id,
       c.change_time AS valid_from,
       lead(c.change_time) OVER (PARTITION BY c.workspace_id, c.cluster_id
                                 ORDER BY c.change_time, c.version_seq) AS valid_to,
       c.cluster_name, c.owned_by AS cluster_owner, c.dbr_version, c.data_security_mode,
       c.worker_node_type, c.driver_node_type,
       wn.core_count AS worker_core_count, wn.memory_mb AS worker_memory_mb,
       wn.gpu_count AS worker_gpu_count, dn.core_count AS driver_core_count,
       dn.memory_mb AS driver_memory_mb,
       p.instance_pool_name AS worker_pool_name, pn.core_count AS worker_pool_core_count
FROM versions c
LEFT JOIN node wn ON wn.account_id = c.account_id AND wn.node_type = c.worker_node_type
LEFT JOIN node dn ON dn.account_id = c.account_id AND dn.node_type = c.driver_node_type
LEFT JOIN LATERAL (
    SELECT ip.instance_pool_name, ip.node_type FROM instance_pools ip
    WHERE ip.workspace_id = c.workspace_id
      AND ip.instance_pool_id = c.worker_instance_pool_id
      AND ip.change_time <= c.change_time
    ORDER BY ip.change_time DESC, ip.version_seq DESC LIMIT 1) p ON TRUE
LEFT JOIN node pn ON pn.account_id = c.account_id AND pn.node_type = p.node_type
