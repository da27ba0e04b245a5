-- Usage and list cost of the enriched billing rows grouped by cluster_name, cluster_owner, dbr_version, worker_core_count, worker_pool_name, worker_pool_core_count.
WITH enriched AS ({billing_usage_enriched})
SELECT cluster_name, cluster_owner, dbr_version, worker_core_count, worker_pool_name, worker_pool_core_count,
       count(*) AS usage_records,
       sum(usage_quantity) AS usage_quantity,
       sum(list_cost_usd) AS list_cost_usd
FROM enriched
GROUP BY ALL
