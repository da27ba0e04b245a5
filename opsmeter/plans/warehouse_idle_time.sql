-- Between any two moments at which something begins or ends, a warehouse is idle or not.
WITH run AS (
    SELECT DISTINCT workspace_id, usage_metadata.warehouse_id AS warehouse_id,
           epoch_us(usage_start_time) AS s, epoch_us(usage_end_time) AS e
    FROM billing_usage WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL
      AND usage_end_time > usage_start_time),
busy AS (
    SELECT DISTINCT workspace_id, compute.warehouse_id AS warehouse_id, epoch_us(start_time) AS s,
           epoch_us(coalesce(end_time, update_time)) AS e
    FROM query_history WHERE coalesce(end_time, update_time) > start_time),
moment AS (
    SELECT workspace_id, warehouse_id, unnest([s, e]) AS t FROM run
    UNION SELECT workspace_id, warehouse_id, unnest([s, e]) FROM busy),
piece AS (
    SELECT *, lead(t) OVER (PARTITION BY workspace_id, warehouse_id ORDER BY t) AS u FROM moment),
known AS (
    SELECT p.*, EXISTS (SELECT 1 FROM busy b WHERE b.workspace_id = p.workspace_id
                        AND b.warehouse_id = p.warehouse_id AND b.s <= p.t AND b.e >= p.u) AS works
    FROM piece p
    WHERE u IS NOT NULL AND EXISTS (SELECT 1 FROM run r WHERE r.workspace_id = p.workspace_id
                                    AND r.warehouse_id = p.warehouse_id AND r.s <= p.t AND r.e >= p.u)),
idle AS (
    SELECT *, sum(fresh) OVER (PARTITION BY workspace_id, warehouse_id ORDER BY t) AS span FROM (
        SELECT *, CASE WHEN lag(u) OVER (PARTITION BY workspace_id, warehouse_id ORDER BY t) = t
                       THEN 0 ELSE 1 END AS fresh
        FROM known WHERE NOT works)),
longest AS (
    SELECT workspace_id, warehouse_id, max(time) AS time FROM (
        SELECT workspace_id, warehouse_id, span, sum(u - t) AS time FROM idle GROUP BY ALL) GROUP BY ALL)
SELECT k.workspace_id, k.warehouse_id,
       (SELECT auto_stop_minutes FROM warehouses w
        WHERE w.workspace_id = k.workspace_id AND w.warehouse_id = k.warehouse_id
        ORDER BY change_time DESC, version_seq DESC LIMIT 1) AS auto_stop_minutes,
       sum(u - t) / 1e6 AS running_seconds, coalesce(sum(u - t) FILTER (NOT works), 0) / 1e6 AS idle_seconds,
       coalesce(any_value(l.time), 0) / 1e6 AS longest_idle_seconds
FROM known k LEFT JOIN longest l ON l.workspace_id = k.workspace_id AND l.warehouse_id = k.warehouse_id
GROUP BY k.workspace_id, k.warehouse_id
