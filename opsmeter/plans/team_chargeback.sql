-- Tagged cost by team, and each workspace's untagged cost split in proportion to it.
WITH priced AS (
    SELECT u.*, u.usage_quantity * CAST((
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) AS DECIMAL(38, 6)) AS list_cost_usd
    FROM billing_usage u),
cost AS (
    SELECT CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, workspace_id,
           custom_tags['team'] AS team, sum(list_cost_usd) AS cost
    FROM priced WHERE list_cost_usd IS NOT NULL GROUP BY ALL),
own AS (SELECT usage_month, workspace_id, sum(cost) AS total FROM cost
        WHERE team IS NOT NULL AND cost > 0 GROUP BY ALL),
share AS (
    SELECT u.usage_month, t.team, CAST(u.cost AS DOUBLE) * coalesce(CAST(t.cost AS DOUBLE) / CAST(o.total AS DOUBLE), 1) AS cost
    FROM cost u
    LEFT JOIN own o ON o.usage_month = u.usage_month AND o.workspace_id = u.workspace_id
    LEFT JOIN cost t ON t.usage_month = u.usage_month AND t.workspace_id = u.workspace_id
        AND t.team IS NOT NULL AND t.cost > 0
    WHERE u.team IS NULL)
SELECT usage_month, team, CAST(sum(direct) AS DECIMAL(38, 12)) AS direct_cost_usd,
       sum(shared) AS shared_cost_usd
FROM (SELECT usage_month, team, cost AS direct, 0.0::DOUBLE AS shared FROM cost WHERE team IS NOT NULL
      UNION ALL SELECT usage_month, team, 0, cost FROM share)
GROUP BY ALL
