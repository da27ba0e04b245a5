-- Instances in use counted at every moment at which one begins.
WITH node AS (
    SELECT DISTINCT n.workspace_id, n.instance_id, epoch_us(n.start_time) AS s, epoch_us(n.end_time) AS e,
           CASE WHEN n.driver THEN c.driver_instance_pool_id ELSE c.worker_instance_pool_id END AS pool
    FROM node_timeline n JOIN LATERAL (
        SELECT * FROM clusters c
        WHERE c.workspace_id = n.workspace_id AND c.cluster_id = n.cluster_id AND c.change_time <= n.start_time
        ORDER BY c.change_time DESC, c.version_seq DESC LIMIT 1) c ON TRUE
    WHERE n.end_time > n.start_time),
used AS (SELECT * FROM node WHERE pool IS NOT NULL),
moment AS (
    SELECT m.workspace_id, m.pool, m.s AS t, count(DISTINCT u.instance_id) AS n
    FROM (SELECT DISTINCT workspace_id, pool, s FROM used) m
    JOIN used u ON u.workspace_id = m.workspace_id AND u.pool = m.pool AND u.s <= m.s AND u.e > m.s
    GROUP BY ALL),
peak AS (SELECT DISTINCT ON (workspace_id, pool) * FROM moment ORDER BY n DESC, t),
-- What a row adds to the time its instance was in use before.
added AS (
    SELECT *, greatest(0, e - greatest(s, coalesce(max(e) OVER (
        PARTITION BY workspace_id, pool, instance_id ORDER BY s, e
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS time
    FROM used)
SELECT a.workspace_id, a.pool AS instance_pool_id, count(DISTINCT a.instance_id) AS instances,
       any_value(p.n) AS peak_used, make_timestamptz(any_value(p.t)) AS peak_time,
       sum(a.time) / 1e6 AS used_seconds,
       (SELECT max_capacity FROM instance_pools i WHERE i.workspace_id = a.workspace_id
        AND i.instance_pool_id = a.pool ORDER BY change_time DESC, version_seq DESC LIMIT 1) AS max_capacity,
       (SELECT min_idle_instances FROM instance_pools i WHERE i.workspace_id = a.workspace_id
        AND i.instance_pool_id = a.pool ORDER BY change_time DESC, version_seq DESC LIMIT 1) AS min_idle_instances
FROM added a JOIN peak p ON p.workspace_id = a.workspace_id AND p.pool = a.pool
GROUP BY a.workspace_id, a.pool
