-- Every lineage event with the workspace name and the statement that caused it.
SELECT l.record_id, l.event_id, l.workspace_id, l.statement_id, l.event_time,
       l.source_table_full_name, l.target_table_full_name, w.workspace_name,
       q.statement_type AS query_statement_type,
       q.execution_status AS query_execution_status,
       q.executed_by AS query_executed_by, q.start_time AS query_start_time
FROM table_lineage l
LEFT JOIN (SELECT workspace_id, any_value(workspace_name) AS workspace_name
           FROM workspaces GROUP BY ALL) w ON w.workspace_id = l.workspace_id
LEFT JOIN query_history q
       ON q.workspace_id = l.workspace_id AND q.statement_id = l.statement_id
