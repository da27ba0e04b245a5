-- SQL warehouse usage: records, list cost and distinct SKUs per usage month,
-- workspace name and the warehouse size in force at each usage start.
SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS usage_month,
       w.workspace_name, wh.warehouse_size,
       count(*) AS usage_records,
       sum(u.usage_quantity * CAST(pr.rate AS DECIMAL(38, 6))) AS list_cost_usd,
       count(DISTINCT u.sku_name) AS distinct_skus
FROM billing_usage u
LEFT JOIN (SELECT workspace_id, any_value(workspace_name) AS workspace_name
           FROM workspaces GROUP BY ALL) w ON w.workspace_id = u.workspace_id
LEFT JOIN LATERAL (
    SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") AS rate
    FROM list_prices p
    WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
      AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
    ORDER BY p.price_start_time DESC LIMIT 1) pr ON TRUE
LEFT JOIN LATERAL (
    SELECT h.warehouse_size FROM warehouses h
    WHERE h.workspace_id = u.workspace_id AND h.warehouse_id = u.usage_metadata.warehouse_id
      AND h.change_time <= u.usage_start_time
    ORDER BY h.change_time DESC, h.version_seq DESC LIMIT 1) wh ON TRUE
WHERE u.billing_origin_product = 'SQL'
GROUP BY ALL
