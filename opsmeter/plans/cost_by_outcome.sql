-- Cost of job runs and ingestion updates by their latest known state.
WITH priced AS (
    SELECT u.*, u.usage_quantity * CAST((
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) AS DECIMAL(38, 6)) AS list_cost_usd
    FROM billing_usage u),
unit AS (
    SELECT *, 'job run' AS kind, usage_metadata.job_run_id AS unit_id FROM priced
    WHERE billing_origin_product = 'JOBS'
    UNION ALL
    SELECT *, 'ingestion update', usage_metadata.dlt_update_id FROM priced
    WHERE billing_origin_product = 'DLT'),
state AS (
    SELECT 'job run' AS kind, workspace_id, run_id AS unit_id, result_state, period_start_time
    FROM job_run_timeline WHERE result_state IS NOT NULL
    UNION ALL
    SELECT 'ingestion update', workspace_id, update_id, result_state, period_start_time
    FROM pipeline_update_timeline WHERE result_state IS NOT NULL)
SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS usage_month, u.workspace_id, u.kind, s.outcome,
       count(DISTINCT u.unit_id) AS units, count(*) AS usage_records, sum(u.list_cost_usd) AS list_cost_usd
FROM unit u LEFT JOIN LATERAL (
    SELECT result_state AS outcome FROM state s
    WHERE s.kind = u.kind AND s.workspace_id = u.workspace_id AND s.unit_id = u.unit_id
    ORDER BY period_start_time DESC, result_state DESC LIMIT 1) s ON TRUE
WHERE u.unit_id IS NOT NULL
GROUP BY ALL
