-- Billing measures by usage month, product and unit.
SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS usage_month,
       u.billing_origin_product, u.usage_unit,
       count(*) AS usage_records,
       sum(u.usage_quantity) AS usage_quantity,
       sum(u.usage_quantity * CAST(pr.rate AS DECIMAL(38, 6))) AS list_cost_usd,
       count(DISTINCT u.workspace_id) AS distinct_workspaces,
       count(DISTINCT u.sku_name) AS distinct_skus
FROM billing_usage u
LEFT JOIN LATERAL (
    SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") AS rate
    FROM list_prices p
    WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
      AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
    ORDER BY p.price_start_time DESC LIMIT 1) pr ON TRUE
GROUP BY ALL
