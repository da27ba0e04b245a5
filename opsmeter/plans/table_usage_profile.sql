-- Reads and writes of each table; each event counts once.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM table_lineage),
seen AS (
    SELECT metastore_id, source_table_full_name AS name, 'r' AS role, created_by, event_time FROM e
    UNION ALL
    SELECT metastore_id, target_table_full_name, 'w', created_by, event_time FROM e),
last AS (SELECT metastore_id, name, max(event_time) AS t FROM seen WHERE role = 'r' GROUP BY ALL)
SELECT s.metastore_id, s.name AS table_full_name,
       count_if(role = 'r') AS reads, count_if(role = 'w') AS writes,
       count(DISTINCT created_by) FILTER (role = 'r') AS readers,
       count(DISTINCT created_by) FILTER (role = 'w') AS writers,
       max(event_time) FILTER (role = 'r') AS last_read_time,
       max(event_time) FILTER (role = 'w') AS last_write_time,
       count_if(role = 'w' AND (l.t IS NULL OR event_time > l.t)) AS writes_since_read
FROM seen s LEFT JOIN last l ON l.metastore_id = s.metastore_id AND l.name = s.name
WHERE s.name IS NOT NULL
GROUP BY ALL
