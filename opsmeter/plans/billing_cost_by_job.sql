-- Usage and list cost of the enriched billing rows grouped by workspace_id, job_name.
WITH enriched AS ({billing_usage_enriched})
SELECT workspace_id, job_name,
       count(*) AS usage_records,
       sum(usage_quantity) AS usage_quantity,
       sum(list_cost_usd) AS list_cost_usd
FROM enriched
GROUP BY ALL
