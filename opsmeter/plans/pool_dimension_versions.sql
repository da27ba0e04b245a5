-- Each distinct instance pool version with its validity window and node hardware.
WITH versions AS (SELECT DISTINCT ON (version_seq) * FROM instance_pools),
node AS (
    SELECT account_id, node_type, any_value(core_count) AS core_count,
           any_value(memory_mb) AS memory_mb
    FROM node_types GROUP BY ALL
)
SELECT p.version_seq, p.workspace_id, p.instance_pool_id,
       p.change_time AS valid_from,
       lead(p.change_time) OVER (PARTITION BY p.workspace_id, p.instance_pool_id
                                 ORDER BY p.change_time, p.version_seq) AS valid_to,
       p.instance_pool_name, p.node_type,
       n.core_count AS pool_core_count, n.memory_mb AS pool_memory_mb
FROM versions p
LEFT JOIN node n ON n.account_id = p.account_id AND n.node_type = p.node_type
