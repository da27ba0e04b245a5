-- List cost of each job run beside its final state and run duration.
WITH cost AS (
    SELECT u.workspace_id, u.usage_metadata.job_run_id AS job_run_id,
           count(*) AS usage_records,
           sum(u.usage_quantity * CAST(pr.rate AS DECIMAL(38, 6))) AS list_cost_usd
    FROM billing_usage u
    LEFT JOIN LATERAL (
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") AS rate
        FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) pr ON TRUE
    WHERE u.billing_origin_product = 'JOBS' AND u.usage_metadata.job_run_id IS NOT NULL
    GROUP BY ALL
),
final_state AS (
    SELECT workspace_id, run_id, arg_max(result_state, period_start_time) AS result_state
    FROM job_run_timeline WHERE result_state IS NOT NULL GROUP BY ALL
),
duration AS (
    SELECT workspace_id, run_id, max(run_duration_seconds) AS run_duration_seconds
    FROM job_run_timeline GROUP BY ALL
)
SELECT c.workspace_id, c.job_run_id, c.usage_records, c.list_cost_usd,
       f.result_state, d.run_duration_seconds
FROM cost c
LEFT JOIN final_state f ON f.workspace_id = c.workspace_id AND f.run_id = c.job_run_id
LEFT JOIN duration d ON d.workspace_id = c.workspace_id AND d.run_id = c.job_run_id
