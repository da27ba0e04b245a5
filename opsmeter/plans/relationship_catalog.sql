-- Every relationship of three facts, by joining each fact row to all rows that meet the literal condition.
WITH c AS (SELECT row_number() OVER () AS pid, *, lead(change_time) OVER (PARTITION BY workspace_id, cluster_id ORDER BY change_time) AS next_time FROM clusters),
j AS (SELECT row_number() OVER () AS pid, *, lead(change_time) OVER (PARTITION BY workspace_id, job_id ORDER BY change_time) AS next_time FROM jobs),
k AS (SELECT row_number() OVER () AS pid, *, lead(change_time) OVER (PARTITION BY workspace_id, job_id, task_key ORDER BY change_time) AS next_time FROM job_tasks),
w AS (SELECT row_number() OVER () AS pid, * FROM workspaces),
t AS (SELECT row_number() OVER () AS pid, * FROM node_types),
task AS (SELECT row_number() OVER () AS rid, period_start_time AS at, * FROM job_task_run_timeline),
upd AS (SELECT row_number() OVER () AS rid, * FROM pipeline_update_timeline),
node AS (SELECT row_number() OVER () AS rid, start_time AS at, * FROM node_timeline),
pairs AS (
    SELECT 'job_task_run_timeline.ws' AS edge, rid, w.pid FROM task f LEFT JOIN w ON f.workspace_id = w.workspace_id
    UNION ALL SELECT 'job_task_run_timeline.job', rid, j.pid FROM task f LEFT JOIN j
        ON f.workspace_id = j.workspace_id AND f.job_id = j.job_id
        AND j.change_time <= f.at AND (j.next_time IS NULL OR f.at < j.next_time)
    UNION ALL SELECT 'job_task_run_timeline.task', rid, k.pid FROM task f LEFT JOIN k
        ON f.workspace_id = k.workspace_id AND f.job_id = k.job_id AND f.task_key = k.task_key
        AND k.change_time <= f.at AND (k.next_time IS NULL OR f.at < k.next_time)
    UNION ALL SELECT 'pipeline_update_timeline.ws', rid, w.pid FROM upd f LEFT JOIN w ON f.workspace_id = w.workspace_id
    UNION ALL SELECT 'node_timeline.ws', rid, w.pid FROM node f LEFT JOIN w ON f.workspace_id = w.workspace_id
    UNION ALL SELECT 'node_timeline.cluster', rid, c.pid FROM node f LEFT JOIN c
        ON f.workspace_id = c.workspace_id AND f.cluster_id = c.cluster_id
        AND c.change_time <= f.at AND (c.next_time IS NULL OR f.at < c.next_time)
    UNION ALL SELECT 'node_timeline.node', rid, t.pid FROM node f LEFT JOIN t
        ON f.account_id = t.account_id AND f.node_type = t.node_type),
per_row AS (SELECT edge, rid, count(pid) AS n FROM pairs GROUP BY ALL),
per_parent AS (SELECT edge, pid, count(*) AS n FROM pairs WHERE pid IS NOT NULL GROUP BY ALL),
figures AS (
    SELECT edge, count(*) AS fact_rows, count_if(n > 0) AS matched_rows, max(n) AS max_matches,
           coalesce((SELECT max(n) FROM per_parent p WHERE p.edge = r.edge), 0) AS max_children
    FROM per_row r GROUP BY edge)
SELECT edge,
       CASE WHEN max_matches <= 1 AND max_children <= 1 THEN '1:1' WHEN max_matches <= 1 THEN 'N:1'
            WHEN max_children <= 1 THEN '1:N' ELSE 'M:N' END AS cardinality,
       matched_rows, matched_rows / fact_rows AS match_rate, max_matches, max_children,
       CASE WHEN matched_rows = 0 THEN 'invalid' WHEN max_matches <= 1 THEN 'validated'
            ELSE 'many-to-many' END AS status
FROM figures
