-- Daily list cost and job run activity per workspace, each fact aggregated first.
WITH cost AS (
    SELECT u.usage_date AS day, u.workspace_id, count(*) AS usage_records,
           sum(u.usage_quantity * CAST(pr.rate AS DECIMAL(38, 6))) AS list_cost_usd
    FROM billing_usage u
    LEFT JOIN LATERAL (
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") AS rate
        FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) pr ON TRUE
    GROUP BY ALL
),
runs AS (
    SELECT CAST(timezone('UTC', period_start_time) AS DATE) AS day, workspace_id,
           count(*) AS run_periods, count(DISTINCT run_id) AS distinct_runs
    FROM job_run_timeline GROUP BY ALL
),
days AS (SELECT day, workspace_id FROM cost UNION SELECT day, workspace_id FROM runs)
SELECT k.day, k.workspace_id, w.workspace_name,
       coalesce(c.usage_records, 0) AS usage_records, c.list_cost_usd,
       coalesce(r.run_periods, 0) AS run_periods, coalesce(r.distinct_runs, 0) AS distinct_runs
FROM days k
LEFT JOIN cost c ON c.day = k.day AND c.workspace_id = k.workspace_id
LEFT JOIN runs r ON r.day = k.day AND r.workspace_id = k.workspace_id
LEFT JOIN (SELECT workspace_id, any_value(workspace_name) AS workspace_name
           FROM workspaces GROUP BY ALL) w ON w.workspace_id = k.workspace_id
