-- Statement measures per UTC day, workspace, compute type and warehouse size.
SELECT CAST(timezone('UTC', q.start_time) AS DATE) AS start_date, q.workspace_id,
       q.compute.type AS compute_type, wh.warehouse_size,
       count(*) AS query_count,
       count(DISTINCT q.statement_id) AS distinct_statements,
       count(*) FILTER (WHERE q.execution_status = 'FAILED') AS failed_queries,
       count(DISTINCT q.executed_by_user_id) AS distinct_users,
       avg(q.total_duration_ms) AS avg_total_duration_ms,
       CAST(sum(q.total_duration_ms) AS BIGINT) AS total_duration_ms,
       avg(q.execution_duration_ms) AS avg_execution_duration_ms,
       CAST(sum(q.read_bytes) AS BIGINT) AS total_read_bytes,
       CAST(sum(q.produced_rows) AS BIGINT) AS total_produced_rows
FROM query_history q
LEFT JOIN LATERAL (
    SELECT h.warehouse_size FROM warehouses h
    WHERE h.workspace_id = q.workspace_id AND h.warehouse_id = q.compute.warehouse_id
      AND h.change_time <= q.start_time
    ORDER BY h.change_time DESC, h.version_seq DESC LIMIT 1) wh ON TRUE
GROUP BY ALL
