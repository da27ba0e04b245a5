-- List cost per SKU over usage whose cluster version in force runs in
-- USER_ISOLATION security mode.
WITH price AS (
    SELECT u.*, pr.rate FROM billing_usage u
    LEFT JOIN LATERAL (
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") AS rate
        FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) pr ON TRUE
)
SELECT u.sku_name, count(*) AS usage_records, sum(u.usage_quantity) AS usage_quantity,
       sum(u.usage_quantity * CAST(u.rate AS DECIMAL(38, 6))) AS list_cost_usd
FROM price u
JOIN LATERAL (
    SELECT c.data_security_mode FROM clusters c
    WHERE c.workspace_id = u.workspace_id AND c.cluster_id = u.usage_metadata.cluster_id
      AND c.change_time <= u.usage_start_time
    ORDER BY c.change_time DESC, c.version_seq DESC LIMIT 1) cl ON TRUE
WHERE u.billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')
  AND cl.data_security_mode = 'USER_ISOLATION'
GROUP BY u.sku_name
