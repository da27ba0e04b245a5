-- List cost per billing product over the seven days before 2026-09-01.
SELECT u.billing_origin_product,
       count(*) AS usage_records,
       count(pr.rate) AS priced_records,
       sum(u.usage_quantity * CAST(pr.rate AS DECIMAL(38, 6))) AS list_cost_usd
FROM billing_usage u
LEFT JOIN LATERAL (
    SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") AS rate
    FROM list_prices p
    WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
      AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
    ORDER BY p.price_start_time DESC LIMIT 1) pr ON TRUE
WHERE u.usage_date >= DATE '2026-09-01' - INTERVAL 7 DAY
GROUP BY u.billing_origin_product
ORDER BY list_cost_usd DESC NULLS LAST
