-- Daily cost beside the mean of the 28 days before, summed day by day.
WITH priced AS (
    SELECT u.*, u.usage_quantity * CAST((
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) AS DECIMAL(38, 6)) AS list_cost_usd
    FROM billing_usage u),
daily AS (
    SELECT usage_date, workspace_id, CAST(coalesce(sum(list_cost_usd), 0) AS DECIMAL(38, 12)) AS cost
    FROM priced GROUP BY ALL),
based AS (
    SELECT d.*, CASE WHEN date_diff('day', (SELECT min(f.usage_date) FROM daily f
                                            WHERE f.workspace_id = d.workspace_id), d.usage_date) >= 28
        THEN coalesce((SELECT CAST(sum(b.cost) AS DOUBLE) FROM daily b
                       WHERE b.workspace_id = d.workspace_id
                         AND date_diff('day', b.usage_date, d.usage_date) BETWEEN 1 AND 28), 0) / 28
        END AS baseline
    FROM daily d)
SELECT usage_date, workspace_id, cost AS list_cost_usd, baseline AS baseline_usd,
       CAST(cost AS DOUBLE) / nullif(baseline, 0) AS ratio
FROM based
