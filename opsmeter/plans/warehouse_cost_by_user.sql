-- Cost of each usage row split over all statements that overlap it, pair by pair.
WITH priced AS (
    SELECT u.*, u.usage_quantity * CAST((
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) AS DECIMAL(38, 6)) AS list_cost_usd
    FROM billing_usage u),
usage AS (
    SELECT row_number() OVER () AS uid, workspace_id, usage_metadata.warehouse_id AS warehouse_id,
           epoch_us(usage_start_time) AS s, epoch_us(usage_end_time) AS e, list_cost_usd AS cost
    FROM priced
    WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL
      AND list_cost_usd IS NOT NULL),
pairs AS (
    SELECT u.uid, q.statement_id, q.executed_by,
           least(u.e, epoch_us(coalesce(q.end_time, q.update_time)))
             - greatest(u.s, epoch_us(q.start_time)) AS overlap
    FROM usage u JOIN query_history q
      ON q.workspace_id = u.workspace_id AND q.compute.warehouse_id = u.warehouse_id
    WHERE overlap > 0),
total AS (SELECT uid, sum(overlap) AS overlap FROM pairs GROUP BY uid)
SELECT u.workspace_id, u.warehouse_id, p.executed_by, count(DISTINCT p.statement_id) AS statements,
       sum(CAST(u.cost AS DOUBLE) * coalesce(p.overlap / t.overlap, 1)) AS list_cost_usd
FROM usage u LEFT JOIN pairs p ON p.uid = u.uid LEFT JOIN total t ON t.uid = u.uid
GROUP BY ALL
