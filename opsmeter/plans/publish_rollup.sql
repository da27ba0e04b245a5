-- Usage on clusters with large workers, by month and workspace name.
WITH e AS ({billing_usage_enriched}),
-- Repeated records are equal in all columns, so any one gives the date.
d AS (SELECT DISTINCT ON (record_id) record_id, usage_date FROM billing_usage)
SELECT CAST(date_trunc('month', d.usage_date) AS DATE) AS usage_month, e.workspace_name,
       count(*) AS usage_records, sum(e.list_cost_usd) AS list_cost_usd,
       count(DISTINCT e.sku_name) AS distinct_skus
FROM e JOIN d ON d.record_id = e.record_id
WHERE e.worker_core_count >= 32
GROUP BY ALL
