-- Usage and list cost of the enriched billing rows grouped by endpoint_name, served_entity_name.
WITH enriched AS ({billing_usage_enriched})
SELECT endpoint_name, served_entity_name,
       count(*) AS usage_records,
       sum(usage_quantity) AS usage_quantity,
       sum(list_cost_usd) AS list_cost_usd
FROM enriched
GROUP BY ALL
