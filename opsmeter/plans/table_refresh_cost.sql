-- Cost of each statement split among the tables it writes.
WITH priced AS (
    SELECT u.*, u.usage_quantity * CAST((
        SELECT coalesce(p.pricing.effective_list."default", p.pricing."default") FROM list_prices p
        WHERE p.sku_name = u.sku_name AND p.price_start_time <= u.usage_start_time
          AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
        ORDER BY p.price_start_time DESC LIMIT 1) AS DECIMAL(38, 6)) AS list_cost_usd
    FROM billing_usage u),
usage AS (
    SELECT row_number() OVER () AS uid, workspace_id, usage_metadata.warehouse_id AS warehouse_id,
           epoch_us(usage_start_time) AS s, epoch_us(usage_end_time) AS e, list_cost_usd AS cost
    FROM priced
    WHERE billing_origin_product = 'SQL' AND usage_metadata.warehouse_id IS NOT NULL
      AND list_cost_usd IS NOT NULL),
pairs AS (
    SELECT u.uid, u.cost, q.workspace_id, q.statement_id,
           least(u.e, epoch_us(coalesce(q.end_time, q.update_time)))
             - greatest(u.s, epoch_us(q.start_time)) AS overlap
    FROM usage u JOIN query_history q
      ON q.workspace_id = u.workspace_id AND q.compute.warehouse_id = u.warehouse_id
    WHERE overlap > 0),
statement AS (
    SELECT workspace_id, statement_id, sum(part) AS cost FROM (
        SELECT *, CAST(cost AS DOUBLE) * overlap / sum(overlap) OVER (PARTITION BY uid) AS part FROM pairs)
    GROUP BY ALL),
written AS (
    SELECT DISTINCT workspace_id, statement_id, metastore_id, target_table_full_name AS name
    FROM table_lineage WHERE metastore_id IS NOT NULL AND target_table_full_name IS NOT NULL),
part AS (
    SELECT w.metastore_id, w.name, s.cost / count(*) OVER (PARTITION BY workspace_id, statement_id) AS cost
    FROM statement s JOIN written w USING (workspace_id, statement_id))
SELECT metastore_id, name AS table_full_name, count(*) AS statements, sum(cost) AS list_cost_usd
FROM part GROUP BY ALL
