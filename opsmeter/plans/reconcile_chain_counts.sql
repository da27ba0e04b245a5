-- Fact rows, model count and sum of counts grouped by the chained worker pool,
-- over usage starting in July 2026.
WITH enriched AS ({billing_usage_enriched}),
kept AS (
    SELECT * FROM enriched
    WHERE usage_start_time >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
      AND usage_start_time < TIMESTAMPTZ '2026-08-01 00:00:00+00'
),
grouped AS (SELECT worker_pool_name, count(*) AS usage_records FROM kept GROUP BY ALL)
SELECT *, fact_rows = model_rows AND model_rows = grouped_sum AS consistent FROM (
SELECT TIMESTAMPTZ '2026-07-01 00:00:00+00' AS window_start,
       TIMESTAMPTZ '2026-08-01 00:00:00+00' AS window_end,
       (SELECT count(*) FROM billing_usage
        WHERE usage_start_time >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
          AND usage_start_time < TIMESTAMPTZ '2026-08-01 00:00:00+00') AS fact_rows,
       (SELECT count(*) FROM kept) AS model_rows,
       (SELECT CAST(coalesce(sum(usage_records), 0) AS BIGINT) FROM grouped) AS grouped_sum
)
