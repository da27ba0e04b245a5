-- Lineage measures per event date, workspace and causing statement type.
SELECT l.event_date, l.workspace_id, q.statement_type AS query_statement_type,
       count(*) AS lineage_events,
       count(DISTINCT l.source_table_full_name) AS distinct_source_tables,
       count(DISTINCT l.target_table_full_name) AS distinct_target_tables,
       count(DISTINCT l.statement_id) AS distinct_statements
FROM table_lineage l
LEFT JOIN query_history q
       ON q.workspace_id = l.workspace_id AND q.statement_id = l.statement_id
GROUP BY ALL
