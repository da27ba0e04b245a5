-- Usage and list cost of the enriched billing rows grouped by workspace_name, warehouse_name, warehouse_size.
WITH enriched AS ({billing_usage_enriched})
SELECT workspace_name, warehouse_name, warehouse_size,
       count(*) AS usage_records,
       sum(usage_quantity) AS usage_quantity,
       sum(list_cost_usd) AS list_cost_usd, count(DISTINCT sku_name) AS distinct_skus
FROM enriched
GROUP BY ALL
